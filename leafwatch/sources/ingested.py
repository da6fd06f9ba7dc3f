"""The record of input files that a repeated batch job has done."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from leafwatch.sources.sinks import ensure_table
from leafwatch.sources.tables import read_table

# A file that is replaced under its old name has another length or time, and counts as new.
FILES = StructType([StructField("path", StringType()), StructField("length", LongType()),
                    StructField("modificationTime", TimestampType())])


def new_files(spark: SparkSession, source: str, record: str) -> list[Row]:
    """The data files of the table ``source`` that ``record`` doesn't hold; none of them is opened."""
    ensure_table(spark, record, FILES)
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
             .select(*FILES.fieldNames()))
    return found.join(spark.read.schema(FILES).parquet(record), FILES.fieldNames(), "left_anti").orderBy("path").collect()


def read_files(spark: SparkSession, files: list[Row], schema: StructType) -> DataFrame:
    """The rows of some Parquet files, after a check of their schema."""
    read_table(spark, files[0].path, schema)
    return spark.read.schema(schema).parquet(*[file.path for file in files])


def record_files(spark: SparkSession, files: list[Row], record: str) -> None:
    """Mark files as done."""
    spark.createDataFrame(files, FILES).coalesce(1).write.mode("append").parquet(record)
