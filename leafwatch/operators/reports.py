"""Fleet reports that combine discovery, polls and readings.

Per-run and per-device reports are built as one union of narrow count rows
followed by one aggregate (partial sums before the shuffle), instead of a
chain of joins between separately aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafwatch.functions.timecols import utc_date


def _counts(df: DataFrame, keys: list[str], names: list[str], **values: Column) -> DataFrame:
    cols = [F.col(k) for k in keys]
    for name in names:
        cols.append((values[name] if name in values else F.lit(0)).cast("bigint").alias(name))
    return df.select(*cols)


def _sum_all(parts: list[DataFrame], keys: list[str], names: list[str]) -> DataFrame:
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy(*keys).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def run_summary(runs: DataFrame, expected: DataFrame, heard: DataFrame, facts: DataFrame,
                readings: DataFrame, evicted: DataFrame) -> DataFrame:
    """One health line per run; every count is 0 when nothing qualifies.

    Polls and evictions of runs that are not in ``runs`` give no line.
    """
    names = ["known", "expected", "found", "unassigned", "polls", "readings", "strikes", "evictions"]
    one = F.lit(1)
    parts = [
        _counts(runs, ["run_id"], names, known=one),
        _counts(expected, ["run_id"], names, expected=one),
        _counts(heard, ["run_id"], names, found=F.col("known").cast("int"),
                unassigned=F.when(F.col("known"), 0).otherwise(F.col("sightings"))),
        _counts(facts, ["run_id"], names, polls=one, strikes=F.col("strike").cast("int")),
        _counts(readings, ["run_id"], names, readings=one),
        _counts(evicted, ["run_id"], names, evictions=one),
    ]
    totals = _sum_all(parts, ["run_id"], names).filter("known > 0")
    return totals.select("run_id", "expected", "found",
                         (F.col("expected") - F.col("found")).alias("missing"),
                         "unassigned", "polls", "readings", "strikes", "evictions")


def device_reliability(expected: DataFrame, first: DataFrame, facts: DataFrame,
                       readings: DataFrame, evicted: DataFrame) -> DataFrame:
    """Per registered sensor across runs: expected, found, polled, read, struck, evicted.

    Counts are first summed per (run_id, device), which spreads a sensor
    expected in many runs over many tasks, and only pairs the registry
    expects are kept before summing per device.
    """
    key = ["run_id", "device"]
    names = ["runs_expected", "runs_found", "polls", "readings", "strikes", "evictions"]
    one = F.lit(1)
    parts = [
        _counts(expected.filter(F.col("device").isNotNull()), key, names, runs_expected=one),
        _counts(first, key, names, runs_found=one),
        _counts(facts.filter(F.col("device").isNotNull()), key, names, polls=one,
                strikes=F.col("strike").cast("int")),
        _counts(readings, key, names, readings=one),
        _counts(evicted.filter(F.col("device").isNotNull()), key, names, evictions=one),
    ]
    per_pair = _sum_all(parts, key, names).filter(F.col("runs_expected") > 0)
    per_device = per_pair.groupBy("device").agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
    share = F.when(F.col("polls") > 0, F.col("readings") / F.col("polls"))
    return per_device.withColumn("ok_share", share.cast("double"))


def device_last_seen(devices: DataFrame, sensor_heard: DataFrame, first: DataFrame,
                     readings: DataFrame, expected: DataFrame) -> DataFrame:
    """For each registered address: last heard, last bound, last read, runs expecting it."""
    null_ts = F.lit(None).cast("timestamp")

    def part(df, device, heard=null_ts, bound=null_ts, read=null_ts, runs=F.lit(0), reg=F.lit(0)):
        return df.select(device.alias("device"), heard.alias("heard"), bound.alias("bound"),
                         read.alias("read"), runs.cast("bigint").alias("runs"),
                         reg.cast("int").alias("reg"))

    parts = [
        part(devices.filter(F.col("device").isNotNull()), F.col("device"), reg=F.lit(1)),
        part(sensor_heard.filter(F.col("peripheral_id").isNotNull()), F.col("peripheral_id"),
             heard=F.col("seen_at")),
        part(first, F.col("device"), bound=F.col("bound_at")),
        part(readings, F.col("device"), read=F.col("time")),
        part(expected.filter(F.col("device").isNotNull()), F.col("device"), runs=F.lit(1)),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (union.groupBy("device")
            .agg(F.max("reg").alias("reg"), F.max("heard").alias("last_heard_at"),
                 F.max("bound").alias("last_bound_at"), F.max("read").alias("last_reading_at"),
                 F.sum("runs").cast("bigint").alias("runs_expected"))
            .filter(F.col("reg") == 1).drop("reg"))


def poll_outcome_counts(facts: DataFrame) -> DataFrame:
    """Fleet-wide polls per UTC day and outcome, with how many timed out."""
    return (facts.withColumn("poll_date", utc_date(F.col("started_at")))
            .groupBy("poll_date", "outcome")
            .agg(F.count(F.lit(1)).alias("polls"), F.count_if("timed_out").alias("timed_out")))


def distinct_peripherals_daily(sightings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Sightings per UTC day and an HyperLogLog++ estimate of distinct addresses.

    The sketch keeps a fixed number of registers per day, so memory does not
    grow with the number of addresses; 1% relative standard error by default.
    """
    return (sightings.filter(F.col("seen_at").isNotNull())
            .withColumn("day", utc_date(F.col("seen_at")))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.approx_count_distinct("peripheral_id", relative_error)
                 .cast("double").alias("distinct_estimate")))


def poll_duration_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily p50, p90 and p99 poll durations (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (facts.filter(F.col("duration_ms").isNotNull())
            .withColumn("day", utc_date(F.col("started_at")))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("polls"), q.alias("q"))
            .select("day", "polls", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def discovery_outcomes(runs: DataFrame, expected: DataFrame, heard: DataFrame,
                       rounds: DataFrame, report: DataFrame) -> DataFrame:
    """Per run: expected, found, missing, unassigned, round results and the missing line."""
    names = ["expected", "found", "unassigned"]
    one = F.lit(1)
    totals = _sum_all([
        _counts(runs, ["run_id"], names),
        _counts(expected, ["run_id"], names, expected=one),
        _counts(heard, ["run_id"], names, found=F.col("known").cast("int"),
                unassigned=F.when(F.col("known"), 0).otherwise(F.col("sightings"))),
    ], ["run_id"], names)
    statuses = (rounds.groupBy("run_id")
                .agg(F.max(F.when(F.col("round") == 1, F.col("status"))).alias("round1_status"),
                     F.max(F.when(F.col("round") == 2, F.col("status"))).alias("round2_status")))
    joined = (totals.join(statuses, "run_id", "left")
              .join(report.select("run_id", "message"), "run_id", "left"))
    return joined.select(
        "run_id", "expected", "found", (F.col("expected") - F.col("found")).alias("missing"),
        F.when(F.col("expected") > 0, F.col("found") == F.col("expected")).alias("complete"),
        "unassigned", "round1_status", "round2_status", "message")


def audit_writes(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Whether the readings table holds each computed reading exactly once.

    ``message`` is the collector's save line: 'Saved data: ' or 'Failed to
    save data: ' and the device label.
    """
    stored_counts = stored.groupBy("poll_id").agg(F.count(F.lit(1)).alias("stored_count"))
    joined = readings.join(stored_counts, "poll_id", "left")
    count = F.coalesce(F.col("stored_count"), F.lit(0)).cast("bigint")
    label = F.concat_ws("", F.col("location"), F.lit(" - "), F.col("plant"), F.lit(" ("),
                        F.col("device"), F.lit(")"))
    saved = count == 1
    return joined.select(
        "poll_id", count.alias("stored_count"), saved.alias("saved_once"),
        F.concat(F.when(saved, F.lit("Saved data: ")).otherwise(F.lit("Failed to save data: ")),
                 label).alias("message"))


def audit_totals(audit: DataFrame) -> DataFrame:
    """Saved, doubled and lost readings in one row."""
    return audit.agg(F.count_if(F.col("stored_count") == 1).alias("saved"),
                     F.count_if(F.col("stored_count") > 1).alias("doubled"),
                     F.count_if(F.col("stored_count") == 0).alias("lost"))
