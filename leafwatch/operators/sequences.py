"""Order-dependent values per key that stay parallel when one key is hot.

A plain window ``partitionBy(key).orderBy(t)`` sorts and buffers every row of
a key in one task.  These helpers first cut each key's rows into time buckets
(days by default, which keep the order because the bucket is monotone in the
ordering time): a small per-bucket aggregate and a window over bucket totals
give each bucket its starting value, and the row-level window then runs per
(key, bucket), so a key holding a large share of the rows is spread over as
many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafwatch.functions.timecols import MICROS_PER_DAY, floor_div

_BUCKET = "_bucket"


def time_bucket(ts: Column, bucket_micros: int = MICROS_PER_DAY) -> Column:
    return floor_div(F.unix_micros(ts), bucket_micros)


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join where a null key value equals null (keys are treated as values)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys + [_BUCKET] else F.col(c)
                             for c in right.columns])
    condition = None
    for c in keys + [_BUCKET]:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        condition = term if condition is None else condition & term
    joined = left.join(renamed, condition)
    return joined.drop(*[f"_r_{c}" for c in keys + [_BUCKET]])


def running_count(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                  flag: Column, out: str, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``out`` = number of rows with ``flag`` true per key up to and including each row.

    Rows are ordered by ``order`` (whose first column is ``time_col``).
    """
    staged = df.withColumn(_BUCKET, time_bucket(F.col(time_col), bucket_micros)) \
        .withColumn("_hit", flag.cast("bigint"))
    totals = staged.groupBy(*keys, _BUCKET).agg(F.sum("_hit").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*keys, _BUCKET,
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    joined = _join_on_keys(staged, bases, keys)
    upto = Window.partitionBy(*keys, _BUCKET).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (joined.withColumn(out, (F.col("_base") + F.sum("_hit").over(upto)).cast("bigint"))
            .drop(_BUCKET, "_hit", "_base"))


def previous_value(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                   value: str, out: str, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row per key in ``order`` (null for the first).

    ``value`` must be ordered like ``order`` (it is the ordering time), so the
    last value of an earlier bucket is its maximum.
    """
    staged = df.withColumn(_BUCKET, time_bucket(F.col(time_col), bucket_micros))
    lasts = staged.groupBy(*keys, _BUCKET).agg(F.max(value).alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy(_BUCKET)
    carried = lasts.select(*keys, _BUCKET, F.lag("_last").over(by_bucket).alias("_carry"))
    joined = _join_on_keys(staged, carried, keys)
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    return (joined.withColumn(out, F.coalesce(F.lag(value).over(in_bucket), F.col("_carry")))
            .drop(_BUCKET, "_carry"))
