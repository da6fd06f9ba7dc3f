"""Device health: strikes, evictions, binding periods, rounds and sweeps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafwatch.functions.text import device_label
from leafwatch.functions.timecols import (
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    plus_micros,
    plus_seconds,
)
from leafwatch.operators.discovery import ATTEMPTS, ROUND_STARTS_S
from leafwatch.operators.payloads import OUTCOMES
from leafwatch.operators.sequences import previous_value, running_count

# Strikes at which a device is unbound and needs a manual reset.
MAX_STRIKES = 2
# Sweep (poll cycle) interval.
SWEEP_S = 20 * 60
# Length of a discovery round: three attempts and two pauses.
ROUND_SPAN_S = 240

POLL_KEY = ["run_id", "device"]


def running_strikes(flags: DataFrame) -> DataFrame:
    """Cumulative strikes per (run_id, device) in (started_at, poll_id) order.

    A successful poll never resets the count.  A null device is one group.
    """
    counted = running_count(flags, POLL_KEY, ["started_at", "poll_id"], "started_at",
                            F.col("strike"), "strikes")
    return counted.select("poll_id", "run_id", "device", "started_at", "strike", "strikes",
                          "strike_at")


def evictions(strikes: DataFrame, max_strikes: int | None = MAX_STRIKES) -> DataFrame:
    """Devices unbound at exactly their ``max_strikes``-th strike in a run.

    At most one row per (run_id, device), since counts never fall back.
    ``max_strikes=None`` reproduces a collector whose registry rows carry no
    initial error count: the count is never a number, so nobody is evicted.
    """
    hit = F.lit(False) if max_strikes is None else F.col("strikes") == max_strikes
    return (strikes.filter(F.col("strike") & hit)
            .select("run_id", "device", "poll_id", F.col("strike_at").alias("evicted_at")))


def evictions_of(struck: DataFrame, max_strikes: int = MAX_STRIKES) -> DataFrame:
    """The same evictions straight from the strike polls: the ``max_strikes``-th of each device.

    Spark keeps only that many rows per device before the shuffle.
    """
    order = Window.partitionBy(*POLL_KEY).orderBy("started_at", "poll_id")
    return (struck.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") == max_strikes)
            .select("run_id", "device", "poll_id", F.col("strike_at").alias("evicted_at")))


def binding_intervals(matched: DataFrame, evicted: DataFrame) -> DataFrame:
    """Periods ``[bound_at, unbound_at)`` during which each expected device is bound.

    A device starts unbound; a sighting while unbound binds it; its eviction
    while bound unbinds it (at equal times the eviction goes first).  As a
    device is evicted at most once per run, there are at most two periods:
    the first sighting opens one, the eviction closes it if it comes later,
    and the first sighting at or after the eviction opens the second.  So
    this is one aggregate per (run_id, device), not a sequential scan.
    """
    ev = evicted.select("run_id", "device", "evicted_at")
    sighting = F.struct("seen_at", "sighting_id", "round", "attempt", "run_started_at")
    grouped = (matched.join(ev, POLL_KEY, "left")
               .groupBy(*POLL_KEY)
               .agg(F.min(sighting).alias("s1"),
                    F.max("evicted_at").alias("ev"),
                    F.min(F.when(F.col("seen_at") >= F.col("evicted_at"), sighting)).alias("s2")))
    closes = F.col("ev").isNotNull() & (F.col("ev") > F.col("s1.seen_at"))

    def period(s: str, unbound):
        return F.struct(F.col(f"{s}.seen_at").alias("bound_at"), unbound.alias("unbound_at"),
                        F.col(f"{s}.sighting_id").alias("sighting_id"),
                        F.col(f"{s}.round").alias("round"), F.col(f"{s}.attempt").alias("attempt"),
                        F.col(f"{s}.run_started_at").alias("run_started_at"))

    first = period("s1", F.when(closes, F.col("ev")))
    second = F.when(closes & F.col("s2").isNotNull(),
                    period("s2", F.lit(None).cast("timestamp")))
    return (grouped.select(*POLL_KEY, F.explode(F.array(first, second)).alias("p"))
            .filter(F.col("p").isNotNull())
            .select(*POLL_KEY, "p.bound_at", "p.unbound_at", "p.sighting_id", "p.round",
                    "p.attempt", "p.run_started_at"))


def holds(at) -> "F.Column":
    """Predicate: the period contains the instant ``at``."""
    return (F.col("bound_at") <= at) & (F.col("unbound_at").isNull() | (at < F.col("unbound_at")))


def pollable_devices(intervals: DataFrame, at: datetime) -> DataFrame:
    """Devices bound, and so polled, when a sweep starts at ``at``."""
    instant = F.lit(at).cast("timestamp")
    return intervals.filter(holds(instant)).select("run_id", "device", "bound_at")


def discovery_rounds(runs: DataFrame, expected: DataFrame, intervals: DataFrame,
                     round_starts_s: tuple[int, ...] = ROUND_STARTS_S) -> DataFrame:
    """Result of each discovery round of each run with expected devices.

    With R the round start and E = R + 240 s: 'complete' when every expected
    device holds a period open at E and the latest of those bindings is at or
    after R (then ended_at and attempts come from that binding); otherwise
    'exhausted' at E after three attempts.  Open periods are counted by
    exploding each period over the rounds, so nothing is joined on a range.
    """
    span = ROUND_SPAN_S * MICROS_PER_SECOND
    rounds_lit = F.array(*[F.struct(F.lit(n).alias("round"),
                                    F.lit(s * MICROS_PER_SECOND).alias("start"))
                           for n, s in enumerate(round_starts_s, start=1)])
    counts = expected.groupBy("run_id").agg(F.count(F.lit(1)).alias("expected"))
    per_round = (runs.select("run_id", "run_started_at").join(counts, "run_id")
                 .select("run_id", "run_started_at", "expected",
                         F.explode(rounds_lit).alias("r"))
                 .select("run_id", "expected", F.col("r.round").alias("round"),
                         plus_micros(F.col("run_started_at"), F.col("r.start")).alias("R")))
    open_at_end = (intervals.select("run_id", "device", "bound_at", "unbound_at", "attempt",
                                    "run_started_at", F.explode(rounds_lit).alias("r"))
                   .withColumn("E", plus_micros(F.col("run_started_at"), F.col("r.start") + span))
                   .filter(holds(F.col("E")))
                   .groupBy("run_id", F.col("r.round").alias("round"))
                   .agg(F.count(F.lit(1)).alias("bound"),
                        F.max(F.struct("bound_at", "attempt")).alias("latest")))
    joined = per_round.join(open_at_end, ["run_id", "round"], "left")
    end = plus_seconds(F.col("R"), ROUND_SPAN_S)
    bound = F.coalesce(F.col("bound"), F.lit(0))
    complete = (bound == F.col("expected")) & (F.col("latest.bound_at") >= F.col("R"))
    complete = F.coalesce(complete, F.lit(False))
    return joined.select(
        "run_id", F.col("round").cast("int").alias("round"),
        F.when(complete, "complete").otherwise("exhausted").alias("status"),
        F.when(complete, F.col("latest.attempt")).otherwise(ATTEMPTS).cast("int").alias("attempts"),
        F.when(complete, F.col("latest.bound_at")).otherwise(end).alias("ended_at"),
        F.col("expected").cast("bigint").alias("expected"),
        bound.cast("bigint").alias("bound"),
        (F.col("expected") - bound).cast("bigint").alias("missing"))


def device_state_changes(intervals: DataFrame, strikes: DataFrame,
                         evicted: DataFrame, max_strikes: int = MAX_STRIKES) -> DataFrame:
    """Every bound, strike and evicted change per run and device, as one log."""
    bound = intervals.select("run_id", "device", F.lit("bound").alias("event"),
                             F.col("bound_at").alias("event_at"),
                             F.col("sighting_id").alias("source_id"),
                             F.lit(None).cast("bigint").alias("strikes"))
    struck = strikes.filter("strike").select("run_id", "device", F.lit("strike").alias("event"),
                                             F.col("strike_at").alias("event_at"),
                                             F.col("poll_id").alias("source_id"), "strikes")
    gone = evicted.select("run_id", "device", F.lit("evicted").alias("event"),
                          F.col("evicted_at").alias("event_at"),
                          F.col("poll_id").alias("source_id"),
                          F.lit(max_strikes).cast("bigint").alias("strikes"))
    return bound.unionByName(struck).unionByName(gone)


def timeout_alerts(strikes: DataFrame, expected: DataFrame,
                   max_strikes: int = MAX_STRIKES) -> DataFrame:
    """The collector's alert line for every strike, and the reset line at the last one.

    The label comes from the expected registry row of (run_id, device); a
    null part, or no such row, prints 'null'.
    """
    registry = expected.select("run_id", F.col("device").alias("_device"),
                               F.col("device").alias("reg_device"), "location", "plant")
    hits = strikes.filter("strike").withColumnRenamed("device", "_device")
    joined = hits.join(registry, ["run_id", "_device"], "left").withColumnRenamed("_device", "device")
    label = device_label(F.col("location"), F.col("plant"), F.col("reg_device"))
    message = F.when(
        F.col("strikes") == max_strikes,
        F.concat(F.lit("Max connection/processing error retry hit. Device needs manual reset: "),
                 label)).otherwise(
        F.concat(F.lit("Peripheral connection/processing timeout: "), label))
    return joined.select("poll_id", "run_id", "device", "strike_at", "strikes",
                         message.alias("message"))


def _cycle_of(ts: str, start: str = "run_started_at"):
    return floor_div(micros_between(F.col(ts), F.col(start)), SWEEP_S * MICROS_PER_SECOND)


def sweep_rosters(runs: DataFrame, facts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Devices due in every 20-minute sweep of every run that polled at all.

    Sweeps are at ``run_started_at + k * 20 min`` for k = 1, 2, ... up to the
    run's last poll start.  Each binding period is expanded into the sweeps it
    covers, so rows are produced per period without any range join.
    """
    period = SWEEP_S * MICROS_PER_SECOND
    last_poll = facts.groupBy("run_id").agg(F.max("started_at").alias("last_poll"))
    starts = runs.select("run_id", "run_started_at")
    iv = (intervals.select("run_id", "device", "bound_at", "unbound_at")
          .join(starts, "run_id").join(last_poll, "run_id"))

    def since(c: str):
        return micros_between(F.col(c), F.col("run_started_at"))

    k_min = F.greatest(F.lit(1), F.ceil(since("bound_at") / F.lit(period)).cast("bigint"))
    k_last = floor_div(since("last_poll"), period)
    k_unbound = F.ceil(since("unbound_at") / F.lit(period)).cast("bigint") - 1
    k_max = F.when(F.col("unbound_at").isNull(), k_last).otherwise(F.least(k_last, k_unbound))
    ks = F.when(k_min <= k_max, F.sequence(k_min, k_max))
    return (iv.select("run_id", "device", "run_started_at", F.explode(ks).alias("sweep"))
            .select("run_id",
                    plus_micros(F.col("run_started_at"), F.col("sweep") * period).alias("sweep_at"),
                    "device", "sweep"))


def unpolled_devices(rosters: DataFrame, facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Roster rows with no poll of the device started within that sweep's 20 minutes.

    Sweep k covers ``[start + k*20 min, start + (k+1)*20 min)``, which is
    exactly poll cycle k, so this is an anti-join on (run_id, device, cycle).
    """
    polled = (facts.select("run_id", "device", "started_at")
              .join(runs.select("run_id", "run_started_at"), "run_id")
              .select("run_id", "device", _cycle_of("started_at").alias("sweep")))
    return (rosters.join(polled, ["run_id", "device", "sweep"], "left_anti")
            .select("run_id", "sweep_at", "device"))


def poll_intervals(facts: DataFrame) -> DataFrame:
    """Milliseconds since the previous poll of the same device in the run."""
    with_prev = previous_value(facts.select("poll_id", "run_id", "device", "started_at"),
                               POLL_KEY, ["started_at", "poll_id"], "started_at",
                               "started_at", "_prev")
    gap = floor_div(micros_between(F.col("started_at"), F.col("_prev")), 1000)
    return with_prev.select("poll_id", "run_id", "device", "started_at", gap.alias("gap_ms"))


def poll_cycles(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Outcome counts per run and 20-minute cycle from the run start."""
    period = SWEEP_S * MICROS_PER_SECOND
    joined = (facts.join(runs.select("run_id", "run_started_at"), "run_id")
              .filter(F.col("started_at") >= F.col("run_started_at"))
              .withColumn("cycle", _cycle_of("started_at")))
    counts = [F.count(F.lit(1)).alias("polls")]
    counts += [F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    counts += [F.count_if(F.col("timed_out")).alias("timed_out"),
               F.count_if(F.col("strike")).alias("strikes")]
    grouped = joined.groupBy("run_id", "cycle", "run_started_at").agg(*counts)
    return grouped.select(
        "run_id", "cycle",
        plus_micros(F.col("run_started_at"), F.col("cycle") * period).alias("cycle_start"),
        "polls", "ok", "connect_error", "missing_characteristic", "short_payload",
        "mode_mismatch", "disconnect_error", "hung", "timed_out", "strikes")
