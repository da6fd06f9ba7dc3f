"""Every batch query equals its reference SQL run in DuckDB over the same tables."""

import datetime as dt

import pytest

from leafwatch.plans import queries, reference_sql
from tests.compare import diff, duck_connection, duck_rows, spark_rows

BATCH = [n for n in reference_sql.EXACT if hasattr(queries, n)]
# Queries whose inputs hold the most nulls, repeats and odd keys.
ODD = ["zone_assignments", "expected_devices", "unassigned_reasons", "registry_address_check",
       "classify_polls", "ingest_readings", "rejected_polls", "binding_intervals",
       "discovery_rounds", "run_summary", "scan_schedules", "missing_report", "collector_log",
       "sweep_durations", "poll_gaps_by_cause", "signal_by_collector", "threshold_spells",
       "sweep_order_check", "reading_losses", "contested_sensors", "plan_zones"]


def _check(spark, data_dir, name):
    df = getattr(queries, name)(spark, data_dir)
    columns, expected = duck_rows(duck_connection(data_dir), reference_sql.EXACT[name])
    assert df.columns == columns
    assert diff(spark_rows(df), expected) == ""


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)


def test_approximate_distinct_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r["day"]: r for r in queries.distinct_peripherals_daily(spark, data_dir).collect()}
    _, exact = duck_rows(duck_connection(data_dir), reference_sql.DISTINCT_PERIPHERALS_DAILY_EXACT)
    assert len(got) == len(exact)
    for day, sightings, distinct in exact:
        row = got[dt.date.fromisoformat(day)]
        assert row["sightings"] == sightings
        assert abs(row["distinct_estimate"] - distinct) <= 0.05 * distinct


def test_approximate_quantiles_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r["day"].isoformat(): r for r in queries.poll_duration_quantiles(spark, data_dir).collect()}
    _, exact = duck_rows(duck_connection(data_dir), reference_sql.POLL_DURATION_QUANTILES_EXACT)
    assert len(got) == len(exact)
    for day, polls, p50, p90, p99 in exact:
        row = got[day]
        assert row["polls"] == polls
        for name, value in (("p50", p50), ("p90", p90), ("p99", p99)):
            assert abs(row[name] - value) <= 0.05 * value
