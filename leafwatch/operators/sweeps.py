"""Sweeps: when the collector polls all bound devices one after another, and whom it misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafwatch.functions.timecols import MICROS_PER_SECOND, floor_div, micros_between, plus_millis, plus_seconds
from leafwatch.operators.health import SWEEP_S, holds
from leafwatch.operators.payloads import DEADLINE_MS


def round_sweep_rosters(rounds: DataFrame, polls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Devices due in the sweep that starts as soon as a discovery round ends.

    A sweep after the run's last poll never took place and has no rows.
    """
    last_poll = polls.groupBy("run_id").agg(F.max("started_at").alias("last_poll"))
    ends = (rounds.select("run_id", "round", F.col("ended_at").alias("sweep_at"))
            .join(last_poll, "run_id").filter(F.col("sweep_at") <= F.col("last_poll")))
    return (ends.join(intervals.select("run_id", "device", "bound_at", "unbound_at"), "run_id")
            .filter(holds(F.col("sweep_at"))).select("run_id", "round", "sweep_at", "device"))


def all_rosters(timed: DataFrame, after_rounds: DataFrame) -> DataFrame:
    """Devices due in the sweeps of both kinds: 'timer' and 'round'."""
    columns = ["run_id", "sweep_at", "device"]
    return (timed.select(*columns, F.lit("timer").alias("kind"))
            .unionByName(after_rounds.select(*columns, F.lit("round").alias("kind"))))


def sweep_polls(rosters: DataFrame, polls: DataFrame, runs: DataFrame) -> DataFrame:
    """Every poll with the sweep that it belongs to: ``sweep_at`` and ``next_at``.

    A sweep lasts until the run's next one, 20 minutes at most.  It touches two
    20-minute cycles of its run at most, so polls meet sweeps on (run, cycle).
    """
    period = SWEEP_S * MICROS_PER_SECOND
    starts = runs.select("run_id", "run_started_at")
    following = F.lead("sweep_at").over(Window.partitionBy("run_id").orderBy("sweep_at"))

    def cycle(ts, before: int = 0):
        return floor_div(micros_between(ts, F.col("run_started_at")) - before, period)

    sweeps = (rosters.select("run_id", "sweep_at").distinct().withColumn("next_at", following)
              .withColumn("until", F.least("next_at", plus_seconds(F.col("sweep_at"), SWEEP_S)))
              .join(starts, "run_id")
              .select("run_id", "sweep_at", "next_at", "until", F.explode(F.sequence(
                  cycle(F.col("sweep_at")), cycle(F.col("until"), before=1))).alias("cycle")))
    return (polls.join(starts, "run_id").withColumn("cycle", cycle(F.col("started_at")))
            .join(sweeps, ["run_id", "cycle"])
            .filter((F.col("started_at") >= F.col("sweep_at")) & (F.col("started_at") < F.col("until")))
            .drop("run_started_at", "cycle", "until"))


def sweep_durations(rosters: DataFrame, in_sweep: DataFrame, deadline_ms: int = DEADLINE_MS) -> DataFrame:
    """How long each sweep took, how many due devices it missed, and whether it ran into the next.

    The collector gives up on a poll at the deadline and goes on.  Counts are
    first taken per device, so that one aggregate serves due and polled devices.
    """
    busy = F.least(F.coalesce("duration_ms", F.lit(deadline_ms)), F.lit(deadline_ms))
    key = ["run_id", "sweep_at"]
    due = rosters.select(*key, "device", "kind", F.lit(0).alias("polls"),
                         F.lit(None).cast("timestamp").alias("ends"), F.lit(None).cast("timestamp").alias("next_at"))
    polled = in_sweep.select(*key, "device", F.lit(None).cast("string").alias("kind"), F.lit(1).alias("polls"),
                             plus_millis(F.col("started_at"), busy).alias("ends"), "next_at")
    per_device = due.unionByName(polled).groupBy(*key, "device").agg(
        F.max("kind").alias("kind"), F.sum("polls").alias("polls"), F.max("ends").alias("ends"),
        F.max("next_at").alias("next_at"))
    took = floor_div(micros_between(F.col("finished_at"), F.col("sweep_at")), 1000)
    return (per_device.groupBy(*key)
            .agg(F.max("kind").alias("kind"), F.count("kind").alias("due"), F.sum("polls").alias("polls"),
                 F.count_if(F.col("kind").isNotNull() & (F.col("polls") == 0)).alias("unpolled"),
                 F.max("ends").alias("finished_at"), F.max("next_at").alias("next_at"))
            .select(*key, "kind", "due", "polls", "unpolled", "finished_at", took.alias("took_ms"),
                    F.coalesce(F.col("finished_at") > F.col("next_at"), F.lit(False)).alias("overran")))


def poll_gaps_by_cause(unpolled: DataFrame, in_sweep: DataFrame, expected: DataFrame) -> DataFrame:
    """Why a sweep missed a device that was due.

    A sweep goes through its devices in registry order.  'passed_over': it
    polled a later device; 'overrun': it got no further, after ``overruns``
    polls of earlier devices that passed their deadline; else 'not_reached'.
    """
    places = expected.select("run_id", "device", "registry_pos")
    key = ["run_id", "sweep_at"]
    missed = unpolled.join(places, ["run_id", "device"]).select(
        *key, "registry_pos", "device", F.lit(0).alias("late"), F.lit(None).cast("bigint").alias("reached"))
    polled = (in_sweep.join(places, ["run_id", "device"]).groupBy(*key, "registry_pos")
              .agg(F.count_if("timed_out").alias("late"))
              .select(*key, "registry_pos", F.lit(None).cast("string").alias("device"), "late",
                      F.col("registry_pos").alias("reached")))
    sweep = Window.partitionBy(*key)
    earlier = sweep.orderBy("registry_pos").rangeBetween(Window.unboundedPreceding, -1)
    cause = (F.when(F.col("last") > F.col("registry_pos"), "passed_over")
             .when(F.col("overruns") > 0, "overrun").otherwise("not_reached"))
    return (missed.unionByName(polled)
            .withColumn("overruns", F.coalesce(F.sum("late").over(earlier), F.lit(0)))
            .withColumn("last", F.max("reached").over(sweep))
            .filter(F.col("device").isNotNull())
            .select(*key, "device", cause.alias("cause"), "overruns"))


def sweep_order_check(durations: DataFrame, in_sweep: DataFrame, expected: DataFrame) -> DataFrame:
    """Whether each sweep polled its devices in registry order.

    A poll is out of order if a device further down the registry was polled before it.
    ``after_overrun`` marks sweeps that the run's previous sweep ran into.
    """
    key = ["run_id", "sweep_at"]
    earlier = (Window.partitionBy(*key).orderBy(F.unix_micros("started_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    counted = (in_sweep.join(expected.select("run_id", "device", "registry_pos"), ["run_id", "device"])
               .withColumn("furthest", F.max("registry_pos").over(earlier)).groupBy(*key)
               .agg(F.count("*").alias("polls"), F.count_if(F.col("furthest") > F.col("registry_pos")).alias("out_of_order")))
    before = F.lag("overran").over(Window.partitionBy("run_id").orderBy("sweep_at"))
    checked = durations.select(*key, "kind", F.coalesce(before, F.lit(False)).alias("after_overrun")).join(counted, key, "left")
    wrong = F.coalesce("out_of_order", F.lit(0))
    return checked.select(*key, "kind", F.coalesce("polls", F.lit(0)).alias("polls"), wrong.alias("out_of_order"),
                          (wrong == 0).alias("in_order"), "after_overrun")
