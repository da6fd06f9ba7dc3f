"""How well the fleet covers its sensors: readings lost, sensors held twice, zones to hand out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafwatch.functions.timecols import MICROS_PER_SECOND, floor_div, micros_between, plus_micros, utc_date
from leafwatch.operators.health import SWEEP_S
from leafwatch.operators.sequences import running_count

FATES = ["read", "failed", "unpolled", "evicted", "not_found"]


def reading_losses(runs: DataFrame, expected: DataFrame, polls: DataFrame, readings: DataFrame,
                   rosters: DataFrame, intervals: DataFrame) -> DataFrame:
    """Readings that the 20-minute sweeps should have given per sensor and day, and what became of them.

    Every sweep up to a run's last poll owes one reading of every expected device.  It was read;
    or its polls failed; or the device was due but not polled; or it had been evicted before the
    sweep; or it was never found.  All but the due readings are few columns per (run, device,
    sweep), so one aggregate over their union tells which applies.
    """
    period = SWEEP_S * MICROS_PER_SECOND

    def sweep(at: str):
        return floor_div(micros_between(F.col(at), F.col("run_started_at")), period)

    starts = runs.select("run_id", "run_started_at")
    last = (polls.groupBy("run_id").agg(F.max("started_at").alias("last_poll")).join(starts, "run_id")
            .select("run_id", "run_started_at", sweep("last_poll").alias("sweeps")).where("sweeps >= 1"))
    gone = intervals.groupBy("run_id", "device").agg(F.min("unbound_at").alias("gone_at"))
    due = (expected.where("device is not null").select("run_id", "device").join(last, "run_id")
           .join(gone, ["run_id", "device"], "left")
           .select("run_id", "device", "run_started_at", "gone_at", F.explode(F.sequence(F.lit(1), "sweeps")).alias("sweep"))
           .withColumn("sweep_at", plus_micros(F.col("run_started_at"), F.col("sweep") * period)))

    def seen(rows: DataFrame, at, rank: int) -> DataFrame:
        return rows.select("run_id", "device", at.alias("sweep"), F.lit(rank).alias("fate"),
                           F.lit(None).cast("date").alias("sweep_date"))

    parts = [
        due.select("run_id", "device", "sweep",
                   F.when(F.col("gone_at") <= F.col("sweep_at"), 3).otherwise(4).alias("fate"),
                   utc_date(F.col("sweep_at")).alias("sweep_date")),
        seen(readings.join(starts, "run_id"), sweep("started_at"), 0),
        seen(polls.join(starts, "run_id"), sweep("started_at"), 1),
        seen(rosters, F.col("sweep"), 2)]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    fates = (union.groupBy("run_id", "device", "sweep").agg(F.min("fate").alias("fate"), F.max("sweep_date").alias("sweep_date"))
             .where("sweep_date is not null"))
    return fates.groupBy("sweep_date", "device").agg(
        F.count("*").alias("due"), *[F.count_if(F.col("fate") == k).alias(name) for k, name in enumerate(FATES)])


def contested_sensors(intervals: DataFrame, polls: DataFrame) -> DataFrame:
    """Unbroken stretches of time in which at least two runs hold the same device.

    A run holds a device while it is bound, at most until the run's last poll.  How many runs hold
    a device changes only where a period begins or ends; counts up to there tell when stretches
    begin and end, and which of them a period overlaps.
    """
    last = polls.groupBy("run_id").agg(F.max("started_at").alias("last_poll"))
    held = (intervals.where("device is not null").join(last, "run_id")
            .select("device", "run_id", F.col("bound_at").alias("since"), F.least("unbound_at", "last_poll").alias("until"))
            .where("since < until"))
    steps = (held.select("device", F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")),
                                                     F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))).alias("s"))
             .groupBy("device", "s.at").agg(F.sum("s.step").alias("step")))
    levels = running_count(steps, ["device"], ["at"], "at", F.col("step"), "holders")
    before = F.col("holders") - F.col("step")
    begins, ends = (F.col("holders") >= 2) & (before < 2), (F.col("holders") < 2) & (before >= 2)
    numbered = running_count(levels.select("device", "at", begins.alias("begins"), ends.alias("ends")),
                             ["device"], ["at"], "at", F.col("begins"), "begun")
    numbered = running_count(numbered, ["device"], ["at"], "at", F.col("ends"), "ended")
    stretches = (numbered.where("begins or ends").groupBy("device", F.when(F.col("begins"), F.col("begun"))
                                                          .otherwise(F.col("ended")).alias("stretch"))
                 .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at")))
    # A period overlaps the stretches from the first that hasn't ended at its start to the last begun before its end.
    first = numbered.select("device", F.col("at").alias("since"), (F.col("ended") + 1).alias("first"))
    final = numbered.select("device", F.col("at").alias("until"), (F.col("begun") - F.col("begins").cast("int")).alias("final"))
    holders = (held.join(first, ["device", "since"]).join(final, ["device", "until"]).where("first <= final")
               .select("device", "run_id", F.explode(F.sequence("first", "final")).alias("stretch"))
               .groupBy("device", "stretch").agg(F.array_sort(F.collect_set("run_id")).alias("run_ids")))
    return stretches.join(holders, ["device", "stretch"]).select("device", "started_at", "ended_at", "run_ids")


def plan_zones(devices: DataFrame, signal: DataFrame) -> DataFrame:
    """For every zone the collector host that hears most of its sensors, among equals the loudest.

    ``signal`` is ``signal_by_collector``; every sighting weighs the same in ``mean_rssi``.
    """
    sensors = devices.where("active and device is not null and zone is not null").select("zone", "device").distinct()
    total = F.sum(F.round(F.col("mean_rssi") * F.col("sightings")))  # a whole number again
    hosts = (sensors.join(signal, "device").groupBy("zone", "server_name")
             .agg(F.count("*").alias("heard"), (total / F.sum("sightings")).alias("mean_rssi")))
    best = hosts.groupBy("zone").agg(F.min(F.struct((-F.col("heard")).alias("heard"), (-F.col("mean_rssi")).alias("mean_rssi"),
                                                    "server_name")).alias("best"))
    return (sensors.groupBy("zone").agg(F.count("*").alias("sensors")).join(best, "zone", "left")
            .select("zone", "best.server_name", "sensors", F.coalesce(-F.col("best.heard"), F.lit(0)).alias("heard"),
                    (-F.col("best.mean_rssi")).alias("mean_rssi")))


def zone_lists(plan: DataFrame) -> DataFrame:
    """The zones of each chosen host as one comma list, as collectors take it."""
    zones = F.transform(F.array_sort(F.collect_list("zone")), lambda z: z.cast("string"))
    return (plan.where("server_name is not null").groupBy("server_name")
            .agg(F.array_join(zones, ",").alias("zones")))
