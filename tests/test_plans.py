"""Plan checks: pushdown, no Cartesian products, no Python in batch plans."""

import pytest

from leafwatch.plans import queries

NAMES = ["ingest_readings", "run_summary", "discovery_outcomes", "device_state_changes",
         "sweep_rosters", "unassigned_reasons", "device_reliability", "poll_cycles",
         "attempt_missing_log", "collector_log", "unpolled_devices", "running_strikes"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_registry_filter_reaches_the_scan(spark, data_root):
    df = queries.active_in_zones(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(active), EqualTo(active,true), In(zone" in plan \
        or ("EqualTo(active,true)" in plan and "In(zone" in plan)


@pytest.mark.parametrize("name", NAMES)
def test_no_cartesian_product_or_python(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_copies_are_dropped_on_narrow_rows(spark, data_root):
    """The dedupe aggregate (and so its shuffle) never carries the nested payload list."""
    plan = _plan(queries.classify_polls(spark, f"{data_root}/sf0.001"))
    aggregates = [line for line in plan.splitlines() if "HashAggregate(keys=" in line]
    assert aggregates
    assert all("characteristics" not in line for line in aggregates)
