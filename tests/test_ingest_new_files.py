"""Repeated ingests read only new poll files and store every poll once."""

import pytest
from pyspark.sql import functions as F

from leafwatch import schemas
from leafwatch.plans import jobs, queries
from leafwatch.sources import ingested
from leafwatch.sources.sinks import read_output
from tests.compare import diff, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeated_ingests(spark, data_root, scratch, monkeypatch, folder):
    source, data, out = f"{data_root}/{folder}", f"{scratch}/data", f"{scratch}/out"
    for table in ("devices", "runs"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{data}/{table}.parquet")
    polls = spark.read.parquet(f"{source}/polls.parquet")
    part = F.pmod(F.xxhash64("poll_id"), F.lit(3))

    def deliver(rows):
        rows.coalesce(1).write.mode("append").parquet(f"{data}/polls.parquet")

    deliver(polls.where(part == 0))
    first = jobs.ingest_new_polls_job(spark, data, out)
    assert first["files"] == 1 and first["readings"] > 0
    assert jobs.ingest_new_polls_job(spark, data, out) == {"files": 0, "readings": 0, "rejected": 0}

    deliver(polls.where(part <= 1))  # some of these came before
    with monkeypatch.context() as patch:
        patch.setattr(ingested, "record_files", lambda *args: 1 / 0)  # the run breaks off before its end
        with pytest.raises(ZeroDivisionError):
            jobs.ingest_new_polls_job(spark, data, out)
    deliver(polls.where(part == 2))
    last = jobs.ingest_new_polls_job(spark, data, out)
    assert last["files"] == 2

    stored = read_output(spark, f"{out}/readings", schemas.READINGS)
    assert diff(spark_rows(stored), spark_rows(queries.ingest_readings(spark, source))) == ""
    rejected = spark.read.parquet(f"{out}/rejected_polls")
    assert rejected.count() + stored.count() == polls.select("poll_id").distinct().count()
