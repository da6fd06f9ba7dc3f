"""Append, audit, backfill and schema checks of the writing jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from leafwatch import schemas
from leafwatch.operators import reports
from leafwatch.plans import jobs, queries
from leafwatch.sources import sinks, tables


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[os.path.relpath(full, path)] = (os.path.getsize(full), os.path.getmtime(full))
    return out


def test_append_twice_doubles_and_audit_finds_it(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    computed = queries.ingest_readings(spark, data)
    path = f"{scratch}/readings"
    n = sinks.append_readings(computed, path)
    assert n == computed.count()
    day = computed.select(F.min("reading_date")).first()[0]
    again = sinks.append_readings(computed.filter(F.col("reading_date") == day), path)
    stored = sinks.read_output(spark, path, schemas.READINGS)
    assert stored.count() == n + again
    last = computed.select(F.max("reading_date")).first()[0]
    audit = reports.audit_writes(computed, stored.filter(F.col("reading_date") != last))
    totals = reports.audit_totals(audit).first().asDict()
    lost = computed.filter(F.col("reading_date") == last).count()
    assert totals == {"saved": n - again - lost, "doubled": again, "lost": lost}
    msg = audit.filter("saved_once").select("message").first()[0]
    assert msg.startswith("Saved data: ")


def test_backfill_replaces_only_its_dates_and_is_idempotent(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    path = f"{scratch}/readings"
    sinks.append_readings(queries.ingest_readings(spark, data), path)
    lo, hi = dt.date(2026, 5, 1), dt.date(2026, 5, 7)
    before = {k: v for k, v in _files(path).items()
              if not any(f"reading_date=2026-05-0{d}" in k for d in range(1, 8))}
    first = jobs.backfill_readings_job(spark, data, path, lo, hi).collect()
    second = jobs.backfill_readings_job(spark, data, path, lo, hi).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    after = {k: v for k, v in _files(path).items() if k in before}
    assert after == before
    want = queries.ingest_readings(spark, data).filter(F.col("reading_date").between(lo, hi))
    assert sorted(map(tuple, second)) == sorted(map(tuple, want.collect()))
    total = sinks.read_output(spark, path, schemas.READINGS).count()
    assert total == queries.ingest_readings(spark, data).count()


def test_ingest_job_writes_readings_and_quarantine(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    counts = jobs.ingest_readings_job(spark, data, f"{scratch}/readings", f"{scratch}/rejected")
    distinct_polls = spark.read.parquet(f"{data}/polls.parquet").select("poll_id").distinct().count()
    assert counts["readings"] + counts["rejected"] == distinct_polls
    stored = spark.read.schema(schemas.REJECTED_POLLS).parquet(f"{scratch}/rejected")
    assert stored.filter(F.col("reason") == "ok").count() == 0


def test_schema_mismatch_fails(spark, scratch):
    spark.createDataFrame([(1, "x")], "registry_pos STRING, device STRING") \
        .write.parquet(f"{scratch}/devices.parquet")
    with pytest.raises(tables.SchemaMismatch):
        tables.scan_devices(spark, f"{scratch}/devices.parquet")


def test_backfill_empties_dates_without_readings(spark, data_root, scratch):
    data, path = f"{data_root}/sf0.001", f"{scratch}/readings"
    day = dt.date(2026, 5, 3)
    stale = queries.ingest_readings(spark, data).limit(1)
    for stored in (day, dt.date(2020, 1, 1), dt.date(2020, 1, 2)):
        sinks.append_readings(stale.withColumn("reading_date", F.lit(stored)), path)
    left = jobs.backfill_readings_job(spark, data, path, dt.date(2020, 1, 1), dt.date(2020, 1, 1))
    assert left.count() == 0
    kept = sinks.read_output(spark, path, schemas.READINGS).select("reading_date").collect()
    assert sorted(r.reading_date for r in kept) == [dt.date(2020, 1, 2), day]


def test_every_registry_file_is_checked(spark, scratch):
    rows = spark.createDataFrame([], schemas.DEVICES)
    rows.write.parquet(f"{scratch}/devices")
    rows.drop("zone").coalesce(1).write.mode("append").parquet(f"{scratch}/devices")
    with pytest.raises(tables.SchemaMismatch):
        tables.scan_devices(spark, f"{scratch}/devices")


def test_outcomes_are_made_from_stored_sightings(spark, data_root):
    """The log of sightings is read once for all outputs of the discovery job."""
    files = jobs.reported_outcomes(spark, f"{data_root}/sf0.001").inputFiles()
    assert any("/accepted-sightings-" in file for file in files)
    assert not any("/sightings.parquet" in file or "/polls.parquet" in file for file in files)
