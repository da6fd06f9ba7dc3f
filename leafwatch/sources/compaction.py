"""Merging the small files of a partitioned table into few large ones.

Appends leave a file per task and date.  ``compact`` rewrites the small files of each date and
swaps the result in.  Nothing is deleted: replaced files move to a folder inside the table that
readers skip (``_replaced``), from where they can be removed once no reader needs them.

A swap is written down before it begins.  Merged files appear before those that they replace go,
so a run that breaks off never loses a row; the next run completes its swap before anything else.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REPLACED = "_replaced"
DEFAULT_TARGET = 128 * 2**20


class RowsChanged(RuntimeError):
    """The merged files don't hold the rows of the files that they are to replace."""


class Folder:
    """File operations on the file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(path))) if self.exists(path) else []

    def move(self, source: str, target: str) -> None:
        """Rename a file; one that has been moved already is left where it is."""
        if not self.exists(source) and self.exists(target):
            return
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


def data_files(spark: SparkSession, path: str, partition_by: str) -> DataFrame:
    """``part`` (the partition's folder), ``name`` and ``length`` of every data file.

    Only the files' names and sizes are read, by Spark tasks where there are many.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    return files.select(F.regexp_extract("path", rf"({partition_by}=[^/]*)/[^/]*$", 1).alias("part"),
                        F.regexp_extract("path", "([^/]*)$", 1).alias("name"), "length")


def small_files(files: DataFrame, target_bytes: int) -> DataFrame:
    """The files to merge, with ``pieces``, the number of files to make of those of their partition.

    A partition below the target becomes one file.  Of a larger one, files under half the target
    are merged if there are several.
    """
    part = Window.partitionBy("part")
    merged = (files.withColumn("whole", F.sum("length").over(part) < target_bytes)
              .where(F.col("whole") | (F.col("length") < target_bytes / 2)))
    return (merged.withColumn("pieces", F.greatest(F.lit(1), F.floor(F.sum("length").over(part) / target_bytes)))
            .withColumn("count", F.count("*").over(part)).where("count > 1").select("part", "name", "pieces"))


def fingerprints(rows: DataFrame, partition_by: str) -> dict:
    """Number of rows and sum of row hashes of each partition."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in rows.groupBy(partition_by).agg(F.count("*"), total).collect()}


def merge_files(spark: SparkSession, path: str, schema: StructType, partition_by: str, files: list,
                folder: str) -> None:
    """Write the rows of ``files`` to ``folder``, each partition in its number of pieces.

    Raises ``RowsChanged`` if the result doesn't hold exactly the same rows.
    """
    rows = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{f.part}/{f.name}" for f in files])
    number = F.regexp_extract(F.col("_metadata.file_path"), rf"({partition_by}=[^/]*)/[^/]*$", 1)
    pieces = {f.part: f.pieces for f in files}
    table = spark.createDataFrame(list(pieces.items()), "part string, pieces long")
    dealt = (rows.select("*", number.alias("part")).join(table, "part")
             .withColumn("piece", F.pmod(F.xxhash64(*schema.names), "pieces")))
    (dealt.repartition(sum(pieces.values()), "part", "piece")
     .select(*schema.names).write.partitionBy(partition_by).parquet(folder))
    before = fingerprints(rows, partition_by)
    after = fingerprints(spark.read.schema(schema).parquet(folder), partition_by)
    if before != after:
        changed = sorted(str(k) for k in before.keys() | after.keys() if before.get(k) != after.get(k))
        raise RowsChanged(f"{path}: merging would change {partition_by} {', '.join(changed)}")


def swap(spark: SparkSession, path: str, run: str) -> None:
    """Carry out the swap written down in a run's folder, from wherever it broke off."""
    folder, home = Folder(spark, path), f"{path}/{REPLACED}/{run}"
    for row in sorted(spark.read.parquet(f"{home}/swap").collect(), key=lambda r: (r.part, r.old)):
        where = f"{home}/{'files' if row.old else 'merged'}/{row.part}/{row.name}"
        source, target = f"{path}/{row.part}/{row.name}", where
        folder.move(*((source, target) if row.old else (target, source)))
    folder.move(f"{home}/swap", f"{home}/swapped")


def unfinished(spark: SparkSession, path: str) -> Iterator[str]:
    """The runs whose swap has begun but not ended."""
    folder = Folder(spark, path)
    return (run for run in folder.names(f"{path}/{REPLACED}") if folder.exists(f"{path}/{REPLACED}/{run}/swap/_SUCCESS"))


def compact(spark: SparkSession, path: str, schema: StructType, partition_by: str,
            target_bytes: int = DEFAULT_TARGET) -> int:
    """Merge the small files of every partition of a Parquet table; return the number of files replaced.

    Afterwards a partition smaller than ``target_bytes`` is one file, and a larger one has at most
    one file under half of it.  Partitions that are so already aren't touched; a second run
    changes nothing.  Files appended meanwhile stay as they are.  A reader that lists the table
    during a swap may see a partition's rows twice for a moment.
    """
    path = path.rstrip("/")
    for run in list(unfinished(spark, path)):
        swap(spark, path, run)
    replaced = 0
    while files := small_files(data_files(spark, path, partition_by), target_bytes).collect():
        run = uuid.uuid4().hex[:12]
        home = f"{path}/{REPLACED}/{run}"
        merge_files(spark, path, schema, partition_by, files, f"{home}/merged")
        fresh = data_files(spark, f"{home}/merged", partition_by).select("part", "name", F.lit(False).alias("old"))
        old = spark.createDataFrame([(f.part, f.name, True) for f in files], fresh.schema)
        fresh.unionByName(old).coalesce(1).write.parquet(f"{home}/swap")
        swap(spark, path, run)
        replaced += len(files)
    return replaced
