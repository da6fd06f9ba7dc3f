"""Registry selection: which devices each collector run is responsible for."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafwatch.functions.text import (
    ADDRESS_PATTERN,
    normalized_address,
    zone_list_text,
    zone_number,
)

REGISTRY_COLUMNS = ["device", "registry_pos", "location", "plant", "zone",
                    "thresholdMoisture", "thresholdFertilizer"]


def active_in_zones(devices: DataFrame, zones: Iterable[int]) -> DataFrame:
    """Active registry rows whose zone is in ``zones``.

    The collector's only registry query: ``active`` must be true (false and
    null are out), a null zone never matches, repeated addresses stay.
    The predicate is pushed into the Parquet scan.
    """
    return devices.filter(F.col("active") & F.col("zone").isin(list(zones)))


def zone_assignments(runs: DataFrame) -> DataFrame:
    """One row per (run_id, zone) a run's typed comma list selects.

    Tokens are trimmed; an empty token is zone 0; decimal whole numbers in INT
    range are zones ('+7', '7.0' give 7); other tokens select nothing; a null
    list gives no rows and the empty string gives zone 0.
    """
    return zone_tokens(runs).distinct()


def zone_tokens(runs: DataFrame) -> DataFrame:
    """(run_id, zone) per selecting token, repeats kept (no shuffle)."""
    tokens = runs.select("run_id", F.explode(F.split(F.col("zones"), ",", -1)).alias("token"))
    return (tokens.select("run_id", zone_number(F.col("token")).alias("zone"))
            .filter(F.col("zone").isNotNull()))


def expected_devices(zone_rows: DataFrame, devices: DataFrame) -> DataFrame:
    """For every run at once, the registry rows it selects.

    Active rows in the run's zones, one per (run_id, device) with the address
    compared exactly (a null address is one value); among rows sharing an
    address the lowest registry_pos wins, as the first match in registry
    order does.  The minimum of a struct led by registry_pos is a plain
    aggregate with a map-side partial step, so a much-repeated address never
    piles up in one task.  ``zone_rows`` may repeat a (run_id, zone) pair
    (``zone_tokens``): the aggregate collapses the repeats, so no separate
    distinct is needed.
    """
    active = devices.filter(F.col("active") & F.col("zone").isNotNull()).select(*REGISTRY_COLUMNS)
    pairs = zone_rows.join(active, "zone")
    first = F.min(F.struct("registry_pos", "location", "plant", "zone",
                           "thresholdMoisture", "thresholdFertilizer")).alias("row")
    return (pairs.groupBy("run_id", "device").agg(first)
            .select("run_id", "device", "row.registry_pos", "row.location", "row.plant",
                    "row.zone", "row.thresholdMoisture", "row.thresholdFertilizer"))


def device_counts(runs: DataFrame, expected: DataFrame) -> DataFrame:
    """Devices each run selects; ``no_devices`` marks runs that start no collection.

    Counts come from one union and one aggregate rather than a join, so every
    run appears, including those with a null, empty or junk zone list.
    """
    all_runs = runs.select("run_id", F.lit(0).alias("n"))
    per_device = expected.select("run_id", F.lit(1).alias("n"))
    counts = (all_runs.unionByName(per_device).groupBy("run_id")
              .agg(F.sum("n").cast("bigint").alias("device_count")))
    return counts.withColumn("no_devices", F.col("device_count") == 0)


def no_device_messages(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """The error line a collector logs when its zones select no device."""
    zones = runs.select("run_id", "zones").distinct()
    return (counts.filter("no_devices").join(zones, "run_id")
            .select("run_id", F.concat(F.lit("No devices assigned to zone "),
                                       zone_list_text(F.col("zones"))).alias("message")))


def duplicate_registry_ids(devices: DataFrame) -> DataFrame:
    """Addresses with two or more registry rows; only the first can bind."""
    return (devices.filter(F.col("device").isNotNull())
            .groupBy("device")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("registry_pos").alias("first_pos"),
                 F.array_sort(F.collect_list("registry_pos")).alias("positions"),
                 F.count_if(F.col("active")).alias("active_rows"))
            .filter(F.col("rows") >= 2))


def uncovered_zones(devices: DataFrame, zone_rows: DataFrame) -> DataFrame:
    """Zones with active sensors that no run ever selects."""
    active = devices.filter(F.col("active") & F.col("zone").isNotNull())
    selected = zone_rows.select("zone").distinct()
    return (active.join(selected, "zone", "left_anti")
            .groupBy("zone")
            .agg(F.count(F.lit(1)).alias("active_rows"),
                 F.countDistinct("device").alias("devices")))


def registry_address_check(devices: DataFrame) -> DataFrame:
    """Registry rows whose address can never equal a sighted address.

    ``problem`` is 'null', 'fixable' (trim, lower-case and '-' to ':' repair
    it) or 'malformed'.
    """
    device = F.col("device")
    flagged = devices.filter(device.isNull() | ~device.rlike(ADDRESS_PATTERN))
    problem = (F.when(device.isNull(), "null")
               .when(normalized_address(device).rlike(ADDRESS_PATTERN), "fixable")
               .otherwise("malformed"))
    return flagged.select("registry_pos", "device", "active", problem.alias("problem"))
