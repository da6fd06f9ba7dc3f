"""Streams equal the batch answer after out-of-order delivery and a restart."""

import datetime as dt
import glob
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leafwatch import schemas
from leafwatch.plans import queries
from leafwatch.plans.fleet import FleetLogs
from leafwatch.sources.sinks import read_output
from leafwatch.streaming import jobs, state
from tests.compare import diff, spark_rows

CHUNKS = 4


def _deliver_in_halves(spark, data, tables, base, start):
    chunked = {}
    for t in tables:
        rows = spark.read.parquet(f"{data}/{t}.parquet").withColumn("_seq", F.monotonically_increasing_id())
        chunked[t] = rows.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy("_seq"))).cache()
    for phase in (range(1, CHUNKS // 2 + 1), range(CHUNKS // 2 + 1, CHUNKS + 1)):
        for c in phase:
            for t in tables:
                (chunked[t].filter(F.col("_chunk") == c).drop("_seq", "_chunk").coalesce(1)
                 .write.parquet(f"{base}/landing/{t}/chunk_{c}"))
        start({t: f"{base}/landing/{t}/*" for t in tables}, f"{base}/checkpoint").awaitTermination()


def test_ingest_stream_equals_batch(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    fleet = FleetLogs(spark, data)
    reg = jobs.Registry.snapshot(fleet.runs, fleet.devices)
    out = f"{scratch}/out"
    _deliver_in_halves(spark, data, ["polls"], scratch, lambda src, cp: jobs.ingest_readings_stream(
        spark, src["polls"], reg, out, cp, keep_latest=True, max_files_per_trigger=1))
    got = read_output(spark, f"{out}/readings", schemas.READINGS)
    assert diff(spark_rows(got), spark_rows(queries.ingest_readings(spark, data))) == ""
    # Replaying every micro-batch under a fresh checkpoint writes nothing twice.
    jobs.ingest_readings_stream(spark, f"{scratch}/landing/polls/*", reg, out,
                                f"{scratch}/checkpoint-replay", keep_latest=True,
                                max_files_per_trigger=1).awaitTermination()
    again = read_output(spark, f"{out}/readings", schemas.READINGS)
    assert diff(spark_rows(again), spark_rows(queries.ingest_readings(spark, data))) == ""
    latest = jobs.latest_state(spark, f"{out}/latest_readings")
    assert diff(spark_rows(latest), spark_rows(queries.latest_readings(spark, data))) == ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_streams_equal_batch_scans(spark, data_root, scratch, folder):
    data = f"{data_root}/{folder}"
    for table, schema, key, time_col in [("sightings", schemas.SIGHTINGS, "sighting_id", "seen_at"),
                                         ("polls", schemas.POLLS, "poll_id", "started_at")]:
        base = f"{scratch}/{table}"
        out = f"{base}/landed"
        _deliver_in_halves(spark, data, [table], base, lambda src, cp: jobs.land_stream(
            spark, src[table], schema, key, time_col, out, cp, max_files_per_trigger=1))
        landed = spark.read.parquet(out).drop("event_date").select(*schema.fieldNames())
        batch = getattr(queries, f"scan_{table}")(spark, data)
        assert diff(spark_rows(landed), spark_rows(batch)) == "", table


@pytest.mark.parametrize("job", ["ingest", "sightings", "fleet"])
def test_outputs_are_made_from_stored_rows(spark, data_root, scratch, monkeypatch, job):
    """A micro-batch is worked out once: all that it appends is read from a table of its rows."""
    data, append_new, sources = f"{data_root}/sf0.001", jobs.append_new, []

    def watched(spark, rows, *args, **options):
        sources.append(rows.inputFiles())
        return append_new(spark, rows, *args, **options)

    monkeypatch.setattr(jobs, "append_new", watched)
    fleet = FleetLogs(spark, data)
    reg = jobs.Registry.snapshot(fleet.runs, fleet.devices)
    sightings, polls, ends = f"{data}/sightings.parque*", f"{data}/polls.parque*", (reg, f"{scratch}/out", f"{scratch}/cp")
    query = {"ingest": lambda: jobs.ingest_readings_stream(spark, polls, *ends),
             "sightings": lambda: jobs.sightings_stream(spark, sightings, *ends),
             "fleet": lambda: jobs.fleet_state_stream(spark, sightings, polls, *ends)}[job]
    query().awaitTermination()
    table = {"ingest": ["split-polls"] * 2, "sightings": ["new-sightings"] * 2,
             "fleet": ["accepted-sightings", "poll-flags"]}[job]
    assert len(sources) == 2
    for name, files in zip(table, sources):
        assert any(f"/{name}-" in file for file in files)


def test_new_sightings_are_stored_without_a_shuffle(spark, scratch, monkeypatch):
    """Copies are dropped by their keys: only rows that are gathered by date are shuffled whole."""
    start, plans, working_table = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), {}, jobs.working_table

    def watched(spark, df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return working_table(spark, df, name)

    monkeypatch.setattr(jobs, "working_table", watched)
    # Made up for the test: sightings of an unknown device, all heard twice.
    heard = [(n, 1, start + dt.timedelta(seconds=n), "d", ["fe95"], None, None) for n in range(50)]
    spark.createDataFrame(heard * 2, schemas.SIGHTINGS).write.parquet(f"{scratch}/sightings")
    reg = jobs.Registry(spark.createDataFrame([(1, start)], "run_id long, run_started_at timestamp"),
                        spark.createDataFrame([], "run_id long, device string"))
    jobs.sightings_stream(spark, f"{scratch}/sightings", reg, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    assert not re.search(r"hashpartitioning\([^)]*sighting_id", plans["new-sightings"])
    for table in ("scan_attempts", "unassigned_sightings"):
        assert spark.read.parquet(f"{scratch}/out/{table}").count() == 50


def test_streams_with_state_write_one_file_per_date(spark, scratch):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    runs = [(r, start + dt.timedelta(days=r % 5)) for r in range(100)]
    # Made up for the test: polls that never finished.
    polls = [(r, r, f"d{r}", at + dt.timedelta(hours=1), None, None, None, None) for r, at in runs]
    spark.createDataFrame(polls, schemas.POLLS).write.parquet(f"{scratch}/polls")
    spark.createDataFrame([], schemas.SIGHTINGS).write.parquet(f"{scratch}/sightings")
    reg = jobs.Registry(spark.createDataFrame(runs, "run_id long, run_started_at timestamp"),
                        spark.createDataFrame([], "run_id long, device string, registry_pos int, location string, "
                                                  "plant string, zone int"))
    state.poll_cycles_stream(spark, f"{scratch}/polls", reg, f"{scratch}/out", f"{scratch}/cycles").awaitTermination()
    state.device_state_stream(spark, f"{scratch}/sightings", f"{scratch}/polls", reg, f"{scratch}/out",
                              f"{scratch}/states").awaitTermination()
    assert state.cycle_counts(spark, f"{scratch}/out").count() == 100
    assert state.device_states(spark, f"{scratch}/out").count() == 100
    for table in ("poll_cycles", "device_states"):
        assert len(glob.glob(f"{scratch}/out/{table}/run_date=*/*.parquet")) == 5
