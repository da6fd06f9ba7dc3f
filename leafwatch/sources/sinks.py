"""Writers of the output tables.

Readings are appended, never upserted, as the collector inserts each reading;
a rerun of the same batch therefore doubles it, which ``audit_writes`` finds.
Backfills replace whole date partitions instead.  A failed write raises and
fails the job; nothing is logged and dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leafwatch import schemas
from leafwatch.session import snapshot_table


# Tables this process has already made sure exist.
_ensured: set[str] = set()


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: str | None = None) -> None:
    """Create an empty Parquet table at ``path`` if none is there (appending nothing)."""
    if path in _ensured:
        return
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    _ensured.add(path)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def gathered(df: DataFrame, partition_by: str) -> DataFrame:
    """``df`` with the rows of each value of ``partition_by`` together.

    A write then makes a few files per value, not one for every task and value.  Adaptive
    execution splits values with very many rows over several tasks.
    """
    return df.hint("rebalance", F.col(partition_by))


def append_partitioned(df: DataFrame, path: str, partition_by: str, name: str = "rows") -> int:
    """Append ``df`` to a table partitioned by ``partition_by``; return the rows written.

    The count is taken by an observation during the write itself, not by a
    second pass over the data.
    """
    observed = Observation(name)
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("append").partitionBy(partition_by).parquet(path)
    return int(observed.get["rows"])


def append_readings(readings: DataFrame, path: str) -> int:
    """Append readings to the date-partitioned readings table; no upsert, no dedup."""
    return append_partitioned(readings.select(*schemas.READING_COLUMNS), path, "reading_date",
                              "readings_appended")


def replace_partitions(df: DataFrame, path: str, partition_by: str, name: str = "rows") -> int:
    """Overwrite only the partitions present in ``df``; others stay untouched."""
    observed = Observation(name)
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    (counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))
    return int(observed.get["rows"])


def backfill_readings(spark: SparkSession, readings: DataFrame, path: str,
                      from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Replace the readings of ``from_date``..``to_date`` (inclusive) with ``readings``.

    Only the partitions of those dates are rewritten, however often it runs;
    a stored date of the range for which there are no readings any more is
    overwritten with an empty partition.
    """
    in_range = F.col("reading_date").between(F.lit(from_date), F.lit(to_date))
    fresh = snapshot_table(spark, readings.filter(in_range).select(*schemas.READING_COLUMNS),
                           "backfill")
    stored = read_output(spark, path, schemas.READINGS).filter(in_range)
    gone = (stored.select("reading_date").distinct()
            .join(fresh.select("reading_date"), "reading_date", "left_anti").collect())
    replace_partitions(fresh, path, "reading_date", "readings_backfilled")
    empty = spark.createDataFrame([], schemas.READINGS).drop("reading_date")
    for row in gone:
        empty.write.mode("overwrite").parquet(f"{path}/reading_date={row.reading_date}")
    return read_output(spark, path, schemas.READINGS).filter(in_range)


def write_quarantine(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Append rejected rows, with their reason, to a quarantine table."""
    observed = Observation("quarantined")
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return int(observed.get["rows"])
