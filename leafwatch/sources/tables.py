"""Typed readers of the collector logs.

Every reader declares its schema and first checks the files against it, so a
missing column or a changed type fails the job instead of turning into nulls.
Logs are redelivered at least once: readers named ``scan_*`` drop the copies
(rows sharing an id are identical), the ``read_*`` ones keep them so that jobs
can narrow rows first and drop copies on the narrow form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leafwatch import schemas


class SchemaMismatch(ValueError):
    """The files at a path lack a declared column or store it with another type."""


# (path, declared schema) pairs already checked in this process.  Reading the
# stored schema costs a footer-reading job, so each input is checked once.
_checked: set[tuple[str, str]] = set()


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Compare the stored schema (file footers only) with the declared one."""
    key = (path, declared.json())
    if key in _checked:
        return
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    _checked.add(key)


def read_table(spark: SparkSession, path: str, schema: StructType,
               check: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, no inference."""
    if check:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def scan_devices(spark: SparkSession, path: str) -> DataFrame:
    """The sensor registry, every row as stored; registry_pos orders it.

    The registry has few files, so each one is checked against the schema.
    """
    registry = read_table(spark, path, schemas.DEVICES)
    for file in registry.inputFiles():
        check_schema(spark, file, schemas.DEVICES)
    return registry


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.RUNS)


def scan_runs(spark: SparkSession, path: str) -> DataFrame:
    """Collector runs, one row per run_id (exact copies dropped)."""
    return read_runs(spark, path).distinct()


def read_sightings(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SIGHTINGS)


def scan_sightings(spark: SparkSession, path: str) -> DataFrame:
    """The advertisement log, one row per sighting_id."""
    return read_sightings(spark, path).distinct()


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.POLLS)


def scan_polls(spark: SparkSession, path: str) -> DataFrame:
    """Raw poll payloads, one row per poll_id, nested bytes kept exactly."""
    return read_polls(spark, path).distinct()


def scan_schedules(spark: SparkSession, path: str) -> DataFrame:
    """Watering schedules, exact repeats dropped, with a time-of-day check.

    ``valid`` is true when hour is 0-23 and minute 0-59, false otherwise,
    including when either is null.
    """
    rows = read_table(spark, path, schemas.SCHEDULES).distinct()
    valid = F.coalesce(F.col("hour").between(0, 23) & F.col("minute").between(0, 59),
                       F.lit(False))
    return rows.withColumn("valid", valid)
