"""Readers of the document forms of the logs.

The registry and the schedules are kept as JSON arrays of documents, one
document per element; registry order is array order.  Sightings and polls
may arrive as JSON lines, with characteristic values written as hex text.
All readers declare their schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from leafwatch import schemas

# Damaged documents fail the job.
STRICT = {"mode": "FAILFAST"}
_REGISTRY_DOCUMENT = StructType([f for f in schemas.DEVICES.fields if f.name != "registry_pos"])


def scan_registry_documents(spark: SparkSession, path: str) -> DataFrame:
    """The registry from JSON array files; ``registry_pos`` is the position in the array.

    Each file is one array, so a file is read whole by one task (registries
    this large belong in Parquet, which ``scan_devices`` reads).  With several
    files, positions continue in file-name order: file i's rows follow all
    rows of files before it.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.input_file_name().alias("file"),
                     F.from_json("value", ArrayType(_REGISTRY_DOCUMENT), STRICT).alias("docs")))
    rows = files.select("file", F.posexplode("docs").alias("pos", "doc"))
    sizes = files.select("file", F.size("docs").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.sum("n").over(earlier).alias("offset"))
    positioned = rows.join(offsets, "file").select(
        "doc.*", (F.coalesce(F.col("offset"), F.lit(0)) + F.col("pos")).cast("bigint")
        .alias("registry_pos"))
    return positioned.select(*schemas.DEVICES.fieldNames())


def scan_schedule_documents(spark: SparkSession, path: str) -> DataFrame:
    """Watering schedules from JSON array files, with the time-of-day check."""
    rows = spark.read.schema(schemas.SCHEDULES).options(multiLine=True, **STRICT).json(path).distinct()
    valid = F.coalesce(F.col("hour").between(0, 23) & F.col("minute").between(0, 59), F.lit(False))
    return rows.withColumn("valid", valid)


def read_sightings_json(spark: SparkSession, path: str) -> DataFrame:
    """Sightings from JSON lines with the declared schema (copies kept)."""
    return spark.read.schema(schemas.SIGHTINGS).options(**STRICT).json(path)


_HEX_CHARACTERISTIC = StructType([StructField("uuid", StringType()),
                                  StructField("value", StringType())])
_POLL_LINES = StructType([StructField(f.name, f.dataType if f.name != "characteristics"
                                      else ArrayType(_HEX_CHARACTERISTIC))
                          for f in schemas.POLLS.fields])


def read_polls_json(spark: SparkSession, path: str) -> DataFrame:
    """Polls from JSON lines, characteristic values as hex text turned into bytes."""
    raw = spark.read.schema(_POLL_LINES).options(**STRICT).json(path)
    chars = F.transform("characteristics", lambda c: F.struct(
        c["uuid"].alias("uuid"), F.unhex(c["value"]).alias("value")))
    return raw.withColumn("characteristics", chars).select(*schemas.POLLS.fieldNames())

