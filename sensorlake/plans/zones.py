"""The five zone jobs, as pure DataFrame functions.

```
customer_trusted        customer_landing where research consent is not null
accelerometer_trusted   accelerometer_landing joined to customer_trusted on user = email
customer_curated        distinct customer_trusted rows whose email has a trusted reading
steptrainer_trusted     steptrainer_landing joined to customer_curated on serialNumber
machinelearning_curated steptrainer_trusted joined to accelerometer_trusted on equal time
```

The joins are inner joins: a key repeated on the customer side (repeated
records, several versions, a shared device) repeats the reading. The time join
has no person key, so every step-trainer reading pairs with every
accelerometer reading of the same millisecond, whoever made it.

Each ``*_query(spark, folder)`` function reads the landing tables from a
folder and returns the stage's result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.operators import consent, joins, rows
from sensorlake.sources.landing import Landing


def customer_trusted(customer_landing: DataFrame) -> DataFrame:
    """Customer records with research consent, all nine columns unchanged."""
    return consent.with_consent(customer_landing)


def accelerometer_trusted(accelerometer_landing: DataFrame, customer_trusted_df: DataFrame) -> DataFrame:
    """Readings whose ``user`` equals a consenting record's ``email`` exactly.

    A reading matching ``k`` consenting records appears ``k`` times; no time
    condition applies; no customer column remains.
    """
    return joins.repeat_by_key_matches(accelerometer_landing, "user", customer_trusted_df, "email")


def customer_curated(customer_trusted_df: DataFrame, accelerometer_trusted_df: DataFrame) -> DataFrame:
    """Distinct consenting records whose e-mail has at least one trusted reading.

    Written as a whole-row distinct followed by a semi-join against the
    distinct readers: one row per distinct record, never one per reading. The
    distinct comes first so that it is partitioned by all nine columns (and
    partially aggregated per task) rather than by e-mail alone, and the
    semi-join on e-mail stays splittable by AQE when one e-mail is hot.
    """
    distinct = rows.distinct_rows(customer_trusted_df)
    return joins.keep_matching_keys(distinct, "email", accelerometer_trusted_df, "user")


def customer_curated_from_landing(customer_trusted_df: DataFrame, accelerometer_landing: DataFrame) -> DataFrame:
    """:func:`customer_curated` without materialising the trusted readings.

    A trusted reading's user is by definition a consenting e-mail, so a
    consenting record has a trusted reading exactly when some landing reading
    carries its e-mail. This skips the reading-times-records join entirely.
    """
    return customer_curated(customer_trusted_df, accelerometer_landing)


def steptrainer_trusted(steptrainer_landing: DataFrame, customer_curated_df: DataFrame, keep_serial: bool = False) -> DataFrame:
    """Step-trainer readings of devices registered to a curated record.

    A reading whose serial belongs to ``k`` curated records appears ``k``
    times. The device job's drop list names the serial number too, so by
    default only ``sensorReadingTime`` and ``distanceFromObject`` remain;
    ``keep_serial=True`` keeps the reading's ``serialNumber`` between them.
    """
    matched = joins.repeat_by_key_matches(steptrainer_landing, "serialNumber", customer_curated_df, "serialNumber")
    if keep_serial:
        return matched.select("sensorReadingTime", "serialNumber", "distanceFromObject")
    return matched.select("sensorReadingTime", "distanceFromObject")


def machinelearning_curated(steptrainer_trusted_df: DataFrame, accelerometer_trusted_df: DataFrame) -> DataFrame:
    """Each step-trainer reading paired with every accelerometer reading of the same millisecond."""
    step = steptrainer_trusted_df.select("sensorReadingTime", "distanceFromObject")
    accel = accelerometer_trusted_df.select("timeStamp", "x", "y", "z")
    paired = joins.pair_on_equal(step, "sensorReadingTime", accel, "timeStamp", "st", "acc")
    return paired.select("st.sensorReadingTime", "st.distanceFromObject", "acc.x", "acc.y", "acc.z")


class Zones:
    """All five zone tables of one landing snapshot, each built on first use and shared.

    Building a stage plans its joins (including the hot-key pass over the
    readings), so stages a caller never touches cost nothing.
    """

    def __init__(self, landing: Landing):
        self.landing = landing

    @cached_property
    def customer_trusted(self) -> DataFrame:
        return customer_trusted(self.landing.customer)

    @cached_property
    def accelerometer_trusted(self) -> DataFrame:
        return accelerometer_trusted(self.landing.accelerometer, self.customer_trusted)

    @cached_property
    def customer_curated(self) -> DataFrame:
        return customer_curated_from_landing(self.customer_trusted, self.landing.accelerometer)

    @cached_property
    def steptrainer_trusted(self) -> DataFrame:
        return steptrainer_trusted(self.landing.steptrainer, self.customer_curated)

    @cached_property
    def machinelearning_curated(self) -> DataFrame:
        return machinelearning_curated(self.steptrainer_trusted, self.accelerometer_trusted)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Zones":
        return cls(Landing.from_folder(spark, folder))

    def table(self, name: str) -> DataFrame:
        if name not in schemas.ZONE_SCHEMAS:
            raise KeyError(name)
        return getattr(self, name)


def customer_trusted_query(spark: SparkSession, folder: str) -> DataFrame:
    return Zones.from_folder(spark, folder).customer_trusted


def accelerometer_trusted_query(spark: SparkSession, folder: str) -> DataFrame:
    return Zones.from_folder(spark, folder).accelerometer_trusted


def customer_curated_query(spark: SparkSession, folder: str) -> DataFrame:
    return Zones.from_folder(spark, folder).customer_curated


def steptrainer_trusted_query(spark: SparkSession, folder: str) -> DataFrame:
    return Zones.from_folder(spark, folder).steptrainer_trusted


def steptrainer_trusted_with_serial_query(spark: SparkSession, folder: str) -> DataFrame:
    zones = Zones.from_folder(spark, folder)
    return steptrainer_trusted(zones.landing.steptrainer, zones.customer_curated, keep_serial=True)


def machinelearning_curated_query(spark: SparkSession, folder: str) -> DataFrame:
    return Zones.from_folder(spark, folder).machinelearning_curated


# Reference SQL of each stage over the landing tables, for checking the
# DataFrame plans against an independent engine.
CUSTOMER_TRUSTED_SQL = """
SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate IS NOT NULL
"""

ACCELEROMETER_TRUSTED_SQL = """
SELECT a.user, a.timeStamp, a.x, a.y, a.z
FROM accelerometer_landing a
JOIN customer_landing c ON a.user = c.email
WHERE c.shareWithResearchAsOfDate IS NOT NULL
"""

CUSTOMER_CURATED_SQL = """
SELECT DISTINCT c.*
FROM customer_landing c
JOIN (SELECT a.user FROM accelerometer_landing a
      JOIN customer_landing c2 ON a.user = c2.email
      WHERE c2.shareWithResearchAsOfDate IS NOT NULL) t ON c.email = t.user
WHERE c.shareWithResearchAsOfDate IS NOT NULL
"""

_CURATED_CTE = f"""
WITH accel_trusted AS ({ACCELEROMETER_TRUSTED_SQL}),
cust_curated AS ({CUSTOMER_CURATED_SQL}),
step_trusted AS (SELECT s.sensorReadingTime, s.serialNumber, s.distanceFromObject
                 FROM steptrainer_landing s JOIN cust_curated cc ON s.serialNumber = cc.serialNumber)
"""

STEPTRAINER_TRUSTED_SQL = _CURATED_CTE + "SELECT sensorReadingTime, distanceFromObject FROM step_trusted"

STEPTRAINER_TRUSTED_WITH_SERIAL_SQL = (
    _CURATED_CTE + "SELECT sensorReadingTime, serialNumber, distanceFromObject FROM step_trusted"
)

MACHINELEARNING_CURATED_SQL = _CURATED_CTE + """
SELECT st.sensorReadingTime, st.distanceFromObject, acc.x, acc.y, acc.z
FROM step_trusted st JOIN accel_trusted acc ON st.sensorReadingTime = acc.timeStamp
"""
