"""Laws between the outputs, and independence from partitioning."""

import pytest
from pyspark.sql import functions as F

from leafwatch.plans import queries
from leafwatch.plans.fleet import FleetLogs
from tests.compare import diff, spark_rows


def test_counting_laws(spark, data_root):
    data = f"{data_root}/odd"
    fleet = FleetLogs(spark, data)
    assert fleet.matched.count() + fleet.unassigned.count() == fleet.accepted.count()
    per_run = queries.run_summary(spark, data)
    assert per_run.filter(F.col("expected") != F.col("found") + F.col("missing")).count() == 0
    missing = fleet.missing.groupBy("run_id").count()
    coverage = queries.discovery_coverage(spark, data).join(missing, "run_id", "left")
    assert coverage.filter(F.col("expected") - F.col("found")
                           != F.coalesce(F.col("count"), F.lit(0))).count() == 0
    polls = spark.read.parquet(f"{data}/polls.parquet").select("poll_id").distinct().count()
    assert fleet.readings.count() + fleet.rejects.count() == polls


@pytest.mark.parametrize("name", ["running_strikes", "poll_intervals", "binding_intervals",
                                  "discovery_outcomes", "device_reliability"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    data = f"{data_root}/sf0.001"
    baseline = spark_rows(getattr(queries, name)(spark, data))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.files.maxPartitionBytes",
                                             "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        other = spark_rows(getattr(queries, name)(spark, data))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert diff(other, baseline) == ""
