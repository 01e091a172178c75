"""Joins of the zone jobs.

All joins are single-key inner equi-joins where null never matches and a key
repeated on the other side multiplies rows. Two shapes occur:

* a *key filter* (readings against customer records): the other side only
  contributes how many rows share the key. It is pre-aggregated to
  ``(key, count)`` before the shuffle, which makes the join many-to-one and
  the build side as small as the number of distinct keys; each kept row is
  then repeated ``count`` times. The aggregate is already hash-partitioned by
  the key, so the join reuses that partitioning.
* a *pairing* (the exact-time join): both sides keep columns, so it is a plain
  equi-join whose output is the product per key. AQE splits skewed partitions;
  nothing can shrink the product itself.

Broadcasting is left to AQE, which decides on measured shuffle sizes.

Hot keys. One e-mail or device can carry a large share of all readings (a
bench rig, a shared device). AQE's skew-join split needs both join inputs to
be plain shuffles, which a pre-aggregated side is not, so joins against a
unique-key side salt hot keys themselves (:func:`join_unique`): a key holding
more rows than an average shuffle partition is spread over as many salt buckets
as its share of the partitions, and only that key's row on the unique side is
replicated per bucket. Fewer keys than partitions can be hot, so the hot-key
list is collected and broadcast with a proven size bound.
"""

from __future__ import annotations

import threading
from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COUNT = "__key_rows"
_KEY = "__key"
_SALT = "__salt"
# Most distinct keys that the frequent-items sketch can follow.
MOST_TRACKED = 1_000_000


_HOT_KEY_MEMO: OrderedDict = OrderedDict()
_HOT_KEY_MEMO_SIZE = 64
_HOT_KEY_LOCK = threading.Lock()


def hot_keys(left: DataFrame, left_key: str, partitions: int | None = None) -> list[tuple[str, int]]:
    """Hot keys of ``left`` (see :func:`find_hot_keys`), remembered per session.

    The list is a statistic, not data: salting by any list returns the same
    rows, so a list remembered from an earlier query over the same plan (the
    same files and expressions) can only make a join slower if the data has
    since changed, never wrong. The memo holds the last 64 lists.
    """
    spark = left.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    memo_key = (id(spark), left.select(left_key).semanticHash(), left_key, parts)
    with _HOT_KEY_LOCK:
        if memo_key in _HOT_KEY_MEMO:
            _HOT_KEY_MEMO.move_to_end(memo_key)
            return _HOT_KEY_MEMO[memo_key]
    found = find_hot_keys(left, left_key, parts)
    with _HOT_KEY_LOCK:
        _HOT_KEY_MEMO[memo_key] = found
        while len(_HOT_KEY_MEMO) > _HOT_KEY_MEMO_SIZE:
            _HOT_KEY_MEMO.popitem(last=False)
    return found


def find_hot_keys(left: DataFrame, left_key: str, partitions: int | None = None) -> list[tuple[str, int]]:
    """Keys too large for one task, with their salt buckets, as a bounded list.

    A key is hot when it holds more rows than an average shuffle partition;
    ``buckets`` is its share of rows times the number of partitions, so each
    bucket holds about one partition's worth. Fewer keys than partitions can be
    hot, which bounds the list. The counts are a frequent-items sketch built in
    one scan of the key column, without a shuffle by key. An estimate that is
    off costs speed, never rows.
    """
    spark = left.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tracked = min(MOST_TRACKED, max(10_000, 8 * parts))
    key = F.col(left_key)
    top = F.expr(f"approx_top_k(`{left_key}`, {min(parts, tracked)}, {tracked})").alias("top")
    found = left.where(key.isNotNull()).agg(F.count(F.lit(1)).alias("total"), top).first()
    return [(r["item"], max(2, -(-r["count"] * parts // found.total))) for r in found.top or [] if r["count"] * parts > found.total]


def join_unique(left: DataFrame, left_key: str, right: DataFrame, right_key: str, how: str, small: bool = False) -> DataFrame:
    """Join ``left`` to ``right`` whose ``right_key`` is unique, salting hot keys.

    ``how`` is ``inner``, ``left_semi`` or ``left_anti``. Left rows of a hot
    key get a salt (``0 .. buckets-1``) from their contents and their input partition. A repeated
    task computes it alike, whatever the order of its rows, and equal rows
    of different partitions are spread too. The key's
    single right row is replicated once per salt; all other keys use salt 0.
    The join on ``(key, salt)`` returns exactly what the plain join returns;
    without hot keys it is the plain join. Left columns are reachable as
    ``__l.<name>`` and right columns as ``__r.<name>``. No key of a ``small``
    left side is too large for one task, so hot keys are not looked for.
    """
    hot = [] if small else hot_keys(left, left_key)
    if not hot:
        cond = F.col(f"__l.`{left_key}`") == F.col(f"__r.`{right_key}`")
        return left.alias("__l").join(right.alias("__r"), cond, how)
    key_type = left.schema[left_key].dataType.simpleString()
    hot_table = F.broadcast(left.sparkSession.createDataFrame(hot, f"k {key_type}, buckets int"))
    hot_l = hot_table.alias("__h")
    lhs = left.alias("__lraw").join(hot_l, F.col(f"__lraw.`{left_key}`") == F.col("__h.k"), "left")
    lhs = lhs.select(
        *[F.col(f"__lraw.`{c}`").alias(c) for c in left.columns],
        F.when(F.col("__h.buckets").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(f"__lraw.`{c}`") for c in left.columns]), F.col("__h.buckets")))
        .cast("int")
        .alias(_SALT),
    ).alias("__l")
    hot_r = hot_table.alias("__h2")
    rhs = right.alias("__rraw").join(hot_r, F.col(f"__rraw.`{right_key}`") == F.col("__h2.k"), "left")
    salts = F.when(F.col("__h2.buckets").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("__h2.buckets") - 1)
    )
    rhs = rhs.select(*[F.col(f"__rraw.`{c}`").alias(c) for c in right.columns], F.explode(salts).alias(_SALT)).alias("__r")
    cond = (F.col(f"__l.`{left_key}`") == F.col(f"__r.`{right_key}`")) & (F.col(f"__l.{_SALT}") == F.col(f"__r.{_SALT}"))
    return lhs.join(rhs, cond, how)


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``(key, rows)`` for every non-null key: a partial-then-final aggregate."""
    return (
        df.where(df[key].isNotNull())
        .groupBy(df[key].alias(_KEY))
        .agg(F.count(F.lit(1)).alias(_COUNT))
    )


def shared_key_counts(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """``(key, left_rows, right_rows)`` for every non-null key that both sides have.

    One aggregate counts both sides. A task that joined the counts of each would
    hold its keys several times over, in two aggregates and two sorts.
    """
    keys = left.select(left[left_key].alias("key"), F.lit(True).alias("left")).union(right.select(right[right_key], F.lit(False)))
    counts = keys.where("key IS NOT NULL").groupBy("key").agg(
        F.count_if("left").alias("left_rows"), F.count_if(~F.col("left")).alias("right_rows")
    )
    return counts.where("left_rows > 0 AND right_rows > 0")


def repeat_by_key_matches(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` as an inner join on ``left_key = right_key`` would emit them.

    Each left row whose key occurs ``k`` times in ``right`` appears ``k`` times
    and only the left columns remain, exactly as ``left.join(right).select(left.*)``
    but without shuffling the right side's rows.
    """
    return repeat_by_counts(left, left_key, key_counts(right, right_key))


def repeat_by_counts(left: DataFrame, left_key: str, counts: DataFrame, small: bool = False) -> DataFrame:
    """Repeat each ``left`` row by the count of its key in a :func:`key_counts` frame.

    Rows whose key is absent (or null) are dropped. Useful when the counts
    are computed once and reused, as by incremental loads. For ``small`` see
    :func:`join_unique`.
    """
    joined = join_unique(left, left_key, counts, _KEY, "inner", small)
    repeated = joined.withColumn("__rep", F.explode(F.array_repeat(F.lit(True), F.col(f"__r.{_COUNT}").cast("int"))))
    return repeated.select(*[F.col(f"__l.`{c}`").alias(c) for c in left.columns])


#: So many rows of a batch fit in every task.
FEW_ROWS = 500_000


def repeat_where_counted(left: DataFrame, left_key: str, counts: DataFrame) -> DataFrame:
    """:func:`repeat_by_counts` for at most ``FEW_ROWS`` rows of ``left``. They go to where ``counts`` is read, which stays there."""
    found = counts.join(F.broadcast(left), counts[_KEY] == left[left_key])
    return found.select(*left.columns, F.explode(F.array_repeat(F.lit(True), F.col(_COUNT).cast("int"))).alias("__rep")).drop("__rep")


def repeat_few(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """:func:`repeat_by_key_matches` for at most ``FEW_ROWS`` rows of ``left``, however long ``right`` is.

    The few keys go to where ``right`` is read, so its other rows are never moved.
    """
    return repeat_by_few(left, left_key, with_few_keys(right, right_key, left, left_key), right_key)


def repeat_by_few(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """:func:`repeat_by_key_matches` for at most ``FEW_ROWS`` distinct keys of ``right``. Rows of ``left`` stay where they are."""
    return repeat_by_counts(left, left_key, F.broadcast(key_counts(right, right_key)), small=True)


def with_few_keys(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """:func:`keep_matching_keys` for at most ``FEW_ROWS`` rows of ``right``. Rows of ``left`` stay where they are."""
    keys = F.broadcast(right.select(right[right_key].alias("__few")))
    return left.join(keys, left[left_key] == keys["__few"], "left_semi")


def keep_matching_keys(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``, each once (a semi-join)."""
    keys = right.where(right[right_key].isNotNull()).select(right[right_key].alias(_KEY)).distinct()
    return join_unique(left, left_key, keys, _KEY, "left_semi").select(*[F.col(f"__l.`{c}`").alias(c) for c in left.columns])


def drop_matching_keys(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is null or occurs nowhere in ``right`` (an anti-join)."""
    keys = right.where(right[right_key].isNotNull()).select(right[right_key].alias(_KEY)).distinct()
    return join_unique(left, left_key, keys, _KEY, "left_anti").select(*[F.col(f"__l.`{c}`").alias(c) for c in left.columns])


def pair_on_equal(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str, left_alias: str = "l", right_alias: str = "r"
) -> DataFrame:
    """Inner equi-join keeping both sides' columns; the product per key.

    The sides are aliased, so callers select ``f"{left_alias}.col"`` even when
    both sides derive from the same table.
    """
    lhs, rhs = left.alias(left_alias), right.alias(right_alias)
    cond = F.col(f"{left_alias}.`{left_key}`") == F.col(f"{right_alias}.`{right_key}`")
    return lhs.join(rhs, cond, "inner")
