"""Session settings and the shared working folder used by writing jobs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  Timestamps are instants; every date the
# jobs derive is computed in UTC independently of the session zone, but a UTC
# session keeps printed values unambiguous.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splits a hot key (one very long run, say) even if that costs another shuffle later on.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def cluster_conf(input_bytes: int, partition_bytes: int = 256 * 2**20) -> dict[str, str]:
    """Scan and shuffle sizing for a total input of ``input_bytes``.

    Scan splits and post-shuffle partitions target ``partition_bytes`` each,
    so a partition fits in executor memory at any input size; AQE coalesces
    small partitions and splits skewed ones (over four targets) in joins.
    For 100 TB of logs at 256 MiB this gives about 400,000 shuffle partitions.
    """
    partitions = max(200, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "leafwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Writing jobs keep their checkpoints, staged tables and stream sinks below
    it, never in a machine-local temporary folder.  Only a local session that
    names no folder gets a temporary one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir)")
    return configured.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def snapshot_table(spark: SparkSession, df, name: str):
    """Write ``df`` once as a Parquet table below the shared folder and read it back.

    Later steps see exactly these rows and none of the lineage behind them.
    Unlike ``DataFrame.checkpoint`` the write goes through adaptive query
    execution, so a small snapshot becomes a few files, not one per shuffle
    partition.
    """
    path = new_job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_table(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A ``snapshot_table`` for the steps inside a ``with`` block; it is removed at the block's end.

    Several outputs can thus be written from rows that are computed once, and that survive the
    loss of an executor.
    """
    path = new_job_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
