"""Discovery: which sightings fall in a scan, bind an expected device or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafwatch.functions.text import device_label, normalized_address
from leafwatch.functions.timecols import MICROS_PER_SECOND, floor_div, micros_between

# The sensors' advertised service id; the scan filters on it.
SENSOR_SERVICE = "fe95"
# Scan rounds start at these offsets into a run (the second is the one-time
# rescan 30 minutes later).
ROUND_STARTS_S = (0, 1800)
# Each round has up to three 60-second attempts with 30 seconds between them.
ATTEMPT_S = 60
PAUSE_S = 30
ATTEMPTS = 3

SIGHTING_COLUMNS = ["sighting_id", "run_id", "seen_at", "peripheral_id"]


def sensor_sightings(sightings: DataFrame) -> DataFrame:
    """Sightings advertising the sensor service id (exact, case-sensitive)."""
    return sightings.filter(F.array_contains("service_uuids", SENSOR_SERVICE))


def scan_attempts(sightings: DataFrame, runs: DataFrame,
                  round_starts_s: tuple[int, ...] = ROUND_STARTS_S,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Tag sightings with round and attempt; drop those heard outside a scan.

    With ``q`` the time since the round began, a sighting is kept when
    ``0 <= q < 240 s`` and ``q mod 90 s < 60 s``; its attempt is
    ``floor(q / 90 s) + 1``.  Rows without run, time or a known run are out.
    Stateless per row after the join to ``runs``, so the same expression
    serves the stream.  ``run_started_at`` is kept for later steps, and so are
    the columns of the sightings named by ``keep``.
    """
    period = (ATTEMPT_S + PAUSE_S) * MICROS_PER_SECOND
    span = ATTEMPTS * period - PAUSE_S * MICROS_PER_SECOND
    starts = runs.select("run_id", "run_started_at")
    joined = (sightings.filter(F.col("run_id").isNotNull() & F.col("seen_at").isNotNull())
              .join(starts, "run_id"))
    offset = micros_between(F.col("seen_at"), F.col("run_started_at"))
    round_no = round_start = None
    for number, start_s in enumerate(round_starts_s, start=1):
        start = F.lit(start_s * MICROS_PER_SECOND)
        inside = ((offset - start) >= 0) & ((offset - start) < span)
        round_no = F.when(inside, number) if round_no is None else round_no.when(inside, number)
        round_start = F.when(inside, start) if round_start is None \
            else round_start.when(inside, start)
    tagged = (joined.withColumn("round", round_no).withColumn("_q", offset - round_start)
              .filter(F.col("round").isNotNull()))
    return (tagged
            .filter(F.pmod(F.col("_q"), F.lit(period)) < ATTEMPT_S * MICROS_PER_SECOND)
            .select(*SIGHTING_COLUMNS,
                    F.col("round").cast("int").alias("round"),
                    (floor_div(F.col("_q"), period) + 1).cast("int").alias("attempt"),
                    floor_div(F.col("_q"), 1000).alias("offset_ms"),
                    "run_started_at", *keep))


def accepted_sightings(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Sensor sightings heard inside a scan attempt, one row per sighting_id.

    Copies are dropped on the four narrow columns before the join to runs.
    """
    narrow = sensor_sightings(sightings).select(*SIGHTING_COLUMNS).distinct()
    return scan_attempts(narrow, runs)


def distinct_sightings(accepted: DataFrame) -> DataFrame:
    """One row per (run, round, attempt, address): a scan reporting no duplicates.

    The kept row is the earliest seen_at, lowest sighting_id at that time;
    ``sightings`` counts the group.  Partial aggregation before the shuffle
    collapses a much-heard address map-side.
    """
    first = F.min(F.struct("seen_at", "sighting_id")).alias("first")
    return (accepted.filter(F.col("peripheral_id").isNotNull())
            .groupBy("run_id", "round", "attempt", "peripheral_id")
            .agg(first, F.count(F.lit(1)).alias("sightings"))
            .select("run_id", "round", "attempt", "peripheral_id",
                    F.col("first.seen_at").alias("first_seen_at"),
                    F.col("first.sighting_id").alias("sighting_id"), "sightings"))


def _expected_by_address(expected: DataFrame) -> DataFrame:
    return expected.select("run_id", F.col("device").alias("peripheral_id"), "device",
                           "registry_pos", "location", "plant", "zone")


def match_sightings(accepted: DataFrame, expected: DataFrame) -> DataFrame:
    """Accepted sightings of a device their run expects, with its registry row.

    An equi-join on (run_id, address), addresses compared exactly.  Internal
    columns (offset_ms, run_started_at) ride along for later steps.
    """
    return (accepted.join(_expected_by_address(expected), ["run_id", "peripheral_id"])
            .select("sighting_id", "run_id", "seen_at", "round", "attempt", "device",
                    "registry_pos", "location", "plant", "zone", "offset_ms",
                    "run_started_at"))


def unassigned_sightings(accepted: DataFrame, expected: DataFrame) -> DataFrame:
    """Accepted sightings of addresses the run does not expect, with the log line."""
    keys = expected.select("run_id", F.col("device").alias("peripheral_id"))
    message = F.concat(F.lit("Found device not assigned to zone: "),
                       F.coalesce(F.col("peripheral_id"), F.lit("null")))
    return (accepted.join(keys, ["run_id", "peripheral_id"], "left_anti")
            .select("sighting_id", "run_id", "seen_at", "peripheral_id", "round", "attempt",
                    message.alias("message")))


def first_sightings(matched: DataFrame) -> DataFrame:
    """The sighting that binds each expected device of a run.

    Earliest seen_at, ties to the lowest sighting_id, over both rounds.  An
    aggregate (minimum of a struct), not a ranking window: no sort, and a
    map-side partial step.
    """
    first = F.min(F.struct("seen_at", "sighting_id", "round", "attempt", "offset_ms",
                           "run_started_at")).alias("f")
    return (matched.groupBy("run_id", "device").agg(first)
            .select("run_id", "device", F.col("f.sighting_id").alias("sighting_id"),
                    F.col("f.seen_at").alias("bound_at"), F.col("f.round").alias("round"),
                    F.col("f.attempt").alias("attempt"), F.col("f.offset_ms").alias("offset_ms"),
                    F.col("f.run_started_at").alias("run_started_at")))


def heard_addresses(accepted: DataFrame, expected: DataFrame) -> DataFrame:
    """Each address that a run heard: how often, and whether the run expects it.

    Sightings are counted before the join, so a much-heard address is one row.
    """
    known = expected.filter(F.col("device").isNotNull()).select(
        "run_id", F.col("device").alias("peripheral_id"), F.lit(True).alias("known"))
    return (accepted.groupBy("run_id", "peripheral_id").agg(F.count(F.lit(1)).alias("sightings"))
            .join(known, ["run_id", "peripheral_id"], "left")
            .withColumn("known", F.col("known").isNotNull()))


def missing_devices(expected: DataFrame, first: DataFrame) -> DataFrame:
    """Expected devices never bound in any scan; a null address is always missing."""
    bound = first.select("run_id", "device")
    return (expected.join(bound, ["run_id", "device"], "left_anti")
            .select("run_id", "device", "registry_pos", "location", "plant", "zone"))


def missing_report(missing: DataFrame) -> DataFrame:
    """The collector's single 'Not able to find' line per run with missing devices.

    Labels follow registry order, each followed by a space; a null part
    prints as 'null'.  Only runs with something missing get a row.
    """
    labelled = missing.withColumn(
        "label", F.concat(device_label(F.col("location"), F.col("plant"), F.col("device")),
                          F.lit(" ")))
    listing = F.expr("listagg(label, '') WITHIN GROUP (ORDER BY registry_pos)")
    return (labelled.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("missing_count"), listing.alias("labels"))
            .select("run_id", "missing_count",
                    F.concat(F.lit("Not able to find: "), F.col("labels")).alias("message")))


def discovery_coverage(expected: DataFrame, first: DataFrame) -> DataFrame:
    """Expected and found devices per run; ``complete`` when all were bound."""
    flags = (expected.select("run_id", "device", F.lit(1).alias("e"), F.lit(0).alias("f"))
             .unionByName(first.select("run_id", "device", F.lit(0).alias("e"),
                                       F.lit(1).alias("f"))))
    counts = (flags.groupBy("run_id")
              .agg(F.sum("e").cast("bigint").alias("expected"),
                   F.sum("f").cast("bigint").alias("found")))
    return (counts.filter(F.col("expected") > 0)
            .withColumn("complete", F.col("found") == F.col("expected")))


def unassigned_reasons(unassigned: DataFrame, devices: DataFrame,
                       zone_rows: DataFrame) -> DataFrame:
    """Why each unassigned sighting matched nothing.

    'inactive': a registry row with exactly this address lies in one of the
    run's zones (so it is not active); 'other_zone': such a row exists
    elsewhere; 'address_format': a row matches once both sides are trimmed,
    lower-cased and '-' is read as ':'; else 'unregistered'.

    One pass over the sightings: the registry has one row per address with
    its zones, and the runs one row each with theirs.
    """
    registry = devices.filter(F.col("device").isNotNull())
    exact = (registry.groupBy(F.col("device").alias("peripheral_id"))
             .agg(F.collect_set("zone").alias("zones")))
    normalized = (registry.select(normalized_address(F.col("device")).alias("norm"))
                  .distinct().withColumn("norm_match", F.lit(True)))
    selected = zone_rows.groupBy("run_id").agg(F.collect_set("zone").alias("run_zones"))
    reason = (F.when(F.arrays_overlap("zones", "run_zones"), "inactive")
              .when(F.col("zones").isNotNull(), "other_zone")
              .when(F.col("norm_match"), "address_format")
              .otherwise("unregistered"))
    return (unassigned.withColumn("norm", normalized_address(F.col("peripheral_id")))
            .join(exact, "peripheral_id", "left").join(normalized, "norm", "left")
            .join(selected, "run_id", "left")
            .select("sighting_id", "run_id", "peripheral_id", reason.alias("reason"), "seen_at"))


def unregistered_sensors(reasons: DataFrame) -> DataFrame:
    """Addresses heard in scans that no registry row names, with how often and when."""
    return (reasons.filter((F.col("reason") == "unregistered") & F.col("peripheral_id").isNotNull())
            .groupBy("peripheral_id")
            .agg(F.countDistinct("run_id").alias("runs"),
                 F.count(F.lit(1)).alias("sightings"),
                 F.min("seen_at").alias("first_seen_at"),
                 F.max("seen_at").alias("last_seen_at")))


def time_to_bind(first: DataFrame) -> DataFrame:
    """How long after its round began each expected device was bound."""
    return first.select("run_id", "device", "round", "attempt",
                        F.col("offset_ms").alias("bind_offset_ms"))


def attempt_missing_log(runs: DataFrame, expected: DataFrame, intervals: DataFrame,
                        rounds: DataFrame,
                        round_starts_s: tuple[int, ...] = ROUND_STARTS_S) -> DataFrame:
    """The 'Not able to find' line logged at the end of every scan attempt.

    At the end of attempt a of a round (``R + (a-1)*90 s + 60 s``) the
    collector logs the devices not bound at that instant, in registry order,
    unless the scan already stopped because every expected device was found.
    A round that completes in attempt c logs attempts 1..c-1; an exhausted
    round logs all three (possibly with nobody missing, when every device was
    already bound before the round began).  Binding periods and expected
    rows are exploded over the attempt ends, so there is no range join.
    """
    period = (ATTEMPT_S + PAUSE_S) * MICROS_PER_SECOND
    ends = F.array(*[F.struct(F.lit(r).alias("round"), F.lit(a).alias("attempt"),
                              F.lit(s * MICROS_PER_SECOND + (a - 1) * period
                                    + ATTEMPT_S * MICROS_PER_SECOND).alias("end_us"))
                     for r, s in enumerate(round_starts_s, start=1)
                     for a in range(1, ATTEMPTS + 1)])
    starts = runs.select("run_id", "run_started_at")
    logged = (rounds.select("run_id", "round", "status", "attempts")
              .join(starts, "run_id")
              .select("run_id", "round", "status", "attempts", "run_started_at",
                      F.explode(ends).alias("e"))
              .filter(F.col("e.round") == F.col("round"))
              .filter((F.col("status") == "exhausted") | (F.col("e.attempt") < F.col("attempts")))
              .select("run_id", "round", F.col("e.attempt").alias("attempt"),
                      F.timestamp_micros(F.unix_micros("run_started_at") + F.col("e.end_us"))
                      .alias("logged_at")))
    open_at = (intervals.select("run_id", "device", "bound_at", "unbound_at", "run_started_at",
                                F.explode(ends).alias("e"))
               .withColumn("logged_at", F.timestamp_micros(
                   F.unix_micros("run_started_at") + F.col("e.end_us")))
               .filter((F.col("bound_at") <= F.col("logged_at"))
                       & (F.col("unbound_at").isNull()
                          | (F.col("unbound_at") > F.col("logged_at"))))
               .select("run_id", "device", F.col("e.round").alias("round"),
                       F.col("e.attempt").alias("attempt")))
    unbound = (expected.select("run_id", "device", "registry_pos", "location", "plant",
                               F.explode(ends).alias("e"))
               .select("run_id", "device", "registry_pos", "location", "plant",
                       F.col("e.round").alias("round"), F.col("e.attempt").alias("attempt"))
               .join(open_at, ["run_id", "round", "attempt", "device"], "left_anti"))
    labelled = unbound.withColumn(
        "label", F.concat(device_label(F.col("location"), F.col("plant"), F.col("device")),
                          F.lit(" ")))
    listing = F.expr("listagg(label, '') WITHIN GROUP (ORDER BY registry_pos)")
    per_attempt = (labelled.groupBy("run_id", "round", "attempt")
                   .agg(F.count(F.lit(1)).alias("missing_count"), listing.alias("labels")))
    joined = logged.join(per_attempt, ["run_id", "round", "attempt"], "left")
    return joined.select(
        "run_id", F.col("round").cast("int").alias("round"),
        F.col("attempt").cast("int").alias("attempt"), "logged_at",
        F.coalesce(F.col("missing_count"), F.lit(0)).cast("bigint").alias("missing_count"),
        F.concat(F.lit("Not able to find: "), F.coalesce(F.col("labels"), F.lit("")))
        .alias("message"))
