"""Features of each recording, delivered once it is complete, while sensor lines arrive.

Lines come in the order of their arrival. A reading that arrives more than
``LONGEST_DELAY_MS`` after its own time is late, whichever batch it is in, and goes to a table
of its own. So the latest arrival is a clock: no reading in time can still come
that was made longer than that delay before it. A recording that ended a pause
before this limit can't change any more. It is delivered, and its readings are forgotten.

Readings of open recordings and the clock are the job's state. Each batch
reads what the batch before left and stores its own, so a replayed batch starts
from the same state and replaces what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.functions.columns import floor_div
from sensorlake.operators.consent import with_consent
from sensorlake.plans.recordings import LONGEST_PAUSE_MS, features, own_devices
from sensorlake.session import checkpoint_dir
from sensorlake.sources import json_lines
from sensorlake.streaming import sinks

LONGEST_DELAY_MS = 48 * 3_600_000
LINE = ("source", "file_path", "line_no", "arrived_at", "body")
RECORDINGS = T.StructType(
    [T.StructField("user", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("start_time", "end_time", "readings")]
    + [T.StructField(c, T.DoubleType()) for c in ("mean_magnitude", "peak_magnitude")]
    + [T.StructField("step_readings", T.LongType()), T.StructField("mean_distance", T.DoubleType())]
)
LATE = T.StructType([schemas.LANDING_RECORDS[c] for c in LINE])
#: What a batch leaves: readings of both sensors, and one row with the clock alone.
STATE = T.StructType(
    [T.StructField("batch", T.LongType()), T.StructField("limit", T.LongType())]
    + [*schemas.ACCELEROMETER_LANDING.fields, *schemas.STEPTRAINER_LANDING.fields]
)


class LiveRecordings:
    """Delivers recordings from a stream of raw lines, for fixed trusted and curated customers.

    ``lines`` is a streaming frame of raw landing records. Under ``root`` lie
    the tables ``recordings``, ``late_readings`` and ``landing_quarantine``, and the state.
    """

    SENSORS = {"accelerometer": "timeStamp", "steptrainer": "sensorReadingTime"}

    def __init__(self, spark: SparkSession, lines: DataFrame, root: str, checkpoint: str, trusted: DataFrame, curated: DataFrame):
        checkpoint_dir(spark)
        self.spark = spark
        self.lines = lines.where(F.col("source").isin(*self.SENSORS))
        self.root = root.rstrip("/")
        self.checkpoint = checkpoint
        people = with_consent(trusted).where("email IS NOT NULL").select(F.col("email").alias("user"))
        self.people = people.distinct().checkpoint()
        self.devices = own_devices(curated).checkpoint()

    def _table(self, name: str, schema: T.StructType) -> DataFrame:
        return sinks.read_table(self.spark, f"{self.root}/{name}", schema)

    def _state(self, batch_id: int | None = None) -> DataFrame:
        """What batch ``batch_id`` left, or the latest one."""
        state = self._table("open_readings", STATE)
        if batch_id is None:
            batch_id = state.agg(F.max("batch")).first()[0]
        return state.where(F.col("batch") == batch_id)

    def _features(self, phones: DataFrame, steps: DataFrame) -> DataFrame:
        return features(phones, steps, self.devices).select(RECORDINGS.fieldNames())

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        cached = [lines.persist(StorageLevel.MEMORY_AND_DISK)]
        try:
            before = self._state(batch_id - 1).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(before)
            passed = before.agg(F.max("limit")).first()[0]
            arrived = lines.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
            limits = [passed, None if arrived is None else -(-arrived // 1000) - LONGEST_DELAY_MS]
            limit = max((x for x in limits if x is not None), default=None)

            bad, late, new = [], [], {}
            for source, time in self.SENSORS.items():
                schema = schemas.LANDING_SCHEMAS[source]
                rows = json_lines.classify_source(lines, source).persist(StorageLevel.MEMORY_AND_DISK)
                cached.append(rows)
                bad.append(json_lines.bad_lines(rows))
                good = json_lines.good_rows(rows, schema, keep=LINE).where(F.col(time).isNotNull())
                is_late = self._is_late(F.col(time), passed)
                late.append(good.where(is_late).select(*LINE))
                new[source] = good.where(~is_late).select(schema.fieldNames())
            sinks.write_batch(reduce(DataFrame.unionByName, bad), f"{self.root}/landing_quarantine", batch_id)
            sinks.write_batch(reduce(DataFrame.unionByName, late), f"{self.root}/late_readings", batch_id)

            phones = new["accelerometer"].join(self.people, "user", "left_semi").unionByName(self._open(before, "accelerometer"))
            steps = new["steptrainer"].join(self.devices, "serialNumber", "left_semi").unionByName(self._open(before, "steptrainer"))
            phones, steps = (x.distinct().persist(StorageLevel.MEMORY_AND_DISK) for x in (phones, steps))
            recordings = self._features(phones, steps).persist(StorageLevel.MEMORY_AND_DISK)
            cached += [phones, steps, recordings]
            complete = F.col("end_time") < F.lit(limit).cast("long") - LONGEST_PAUSE_MS
            sinks.write_batch(recordings.where(complete), f"{self.root}/recordings", batch_id)
            self._leave(batch_id, limit, recordings.where(~complete), phones, steps)
        finally:
            for frame in cached:
                frame.unpersist()

    @staticmethod
    def _is_late(time: Column, passed: int | None) -> Column:
        """Whether a reading arrived too late, or, if lines came out of order, after its recording was delivered."""
        late = time < floor_div(F.unix_micros("arrived_at") + 999, 1000) - LONGEST_DELAY_MS
        return late if passed is None else late | (time < passed)

    def _open(self, state: DataFrame, source: str) -> DataFrame:
        return state.where(F.col(self.SENSORS[source]).isNotNull()).select(schemas.LANDING_SCHEMAS[source].fieldNames())

    def _leave(self, batch_id: int, limit: int | None, still_open: DataFrame, phones: DataFrame, steps: DataFrame) -> None:
        """Store the readings that open or future recordings can need, in one of two places in turn."""
        starts = still_open.groupBy("user").agg(F.min("start_time").alias("first"))
        phones = phones.join(starts, "user").where(F.col("timeStamp") >= F.col("first")).drop("first")
        devices = self.devices.join(starts, "user").groupBy("serialNumber").agg(F.min("first").alias("first"))
        needed = F.col("sensorReadingTime") >= F.least(F.lit(limit).cast("long"), "first")
        steps = steps.join(devices, "serialNumber", "left").where(needed).drop("first")
        clock = self.spark.createDataFrame([(limit,)], "limit long")
        state = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [clock, phones, steps])
        sinks.write_batch(state.withColumn("batch", F.lit(batch_id).cast("long")), f"{self.root}/open_readings", batch_id % 2)

    def start(self, available_now: bool = True) -> StreamingQuery:
        writer = self.lines.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def run(self) -> DataFrame:
        """Process every line that has arrived; return the recordings delivered so far."""
        self.start(available_now=True).awaitTermination()
        return self.delivered()

    def delivered(self) -> DataFrame:
        return self._table("recordings", RECORDINGS)

    def all_recordings(self) -> DataFrame:
        """Delivered recordings and the open ones as they stand, which is final once the stream has ended."""
        state = self._state()
        return self.delivered().unionByName(self._features(self._open(state, "accelerometer"), self._open(state, "steptrainer")))

    def late_readings(self) -> DataFrame:
        return self._table("late_readings", LATE)

    def quarantined(self) -> DataFrame:
        return self._table("landing_quarantine", schemas.QUARANTINE)
