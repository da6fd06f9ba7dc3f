"""What the readings say about the plants, and how well collectors hear their sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafwatch.operators.sequences import running_count


def daily_conditions(readings: DataFrame) -> DataFrame:
    """Range and mean of each measurement per sensor and UTC day."""
    def stats(column: str, *names: str):
        return [getattr(F, {"mean": "avg"}.get(n, n))(column).alias(f"{column}_{n}") for n in names]

    return readings.groupBy("reading_date", "device").agg(
        F.count(F.lit(1)).alias("readings"), *stats("temperature", "min", "mean", "max"),
        *stats("lux", "mean", "max"), *stats("moisture", "min", "mean", "max"),
        *stats("fertility", "min", "mean", "max"))


def threshold_spells(readings: DataFrame) -> DataFrame:
    """Unbroken series of readings below the registry's thresholds, per sensor and need.

    The readings that are not low number the spells: a spell's readings share
    the count of those before it, and the next one ends it.  So each spell is a
    plain aggregate, and a sensor with very many readings is counted in parts.
    """
    def need(name: str, value: str, threshold: str):
        return F.struct(F.lit(name).alias("need"), F.col(value).alias("value"),
                        (F.col(value) < F.col(threshold)).alias("low"))

    needs = F.array(need("water", "moisture", "thresholdMoisture"),
                    need("fertilizer", "fertility", "thresholdFertilizer"))
    rows = (readings.select("device", "time", "poll_id", "location", "plant", F.explode(needs).alias("n"))
            .select("device", "time", "poll_id", "location", "plant", "n.*"))
    counted = running_count(rows, ["device", "need"], ["time", "poll_id"], "time", ~F.col("low"), "others")
    low = F.col("low")
    spell = F.when(low, F.col("others")).otherwise(F.col("others") - 1)
    return (counted.groupBy("device", "need", spell.alias("spell"))
            .agg(F.min(F.when(low, F.struct("time", "poll_id"))).alias("first"),
                 F.min(F.when(~low, F.col("time"))).alias("ended_at"), F.count_if(low).alias("readings"),
                 F.min(F.when(low, F.col("value"))).alias("lowest"),
                 F.max(F.when(low, F.struct("time", "poll_id", "location", "plant"))).alias("last"))
            .filter(F.col("readings") > 0)
            .select("device", "need", F.col("first.poll_id").alias("first_poll_id"),
                    F.col("first.time").alias("started_at"), "ended_at", "readings", "lowest",
                    "last.location", "last.plant"))


def signal_by_collector(heard: DataFrame, runs: DataFrame, devices: DataFrame) -> DataFrame:
    """How strongly each collector host hears each registered sensor; the best host has place 1."""
    hosts = runs.select("run_id", "server_name").filter(F.col("server_name").isNotNull()).distinct()
    registered = devices.select("device").distinct()
    per_run = (heard.filter(F.col("rssi").isNotNull())
               .select("sighting_id", "run_id", F.col("peripheral_id").alias("device"), "rssi").distinct()
               .groupBy("run_id", "device")
               .agg(F.count(F.lit(1)).alias("sightings"), F.sum("rssi").alias("total"), F.max("rssi").alias("best")))
    strongest = Window.partitionBy("device").orderBy(F.desc("mean_rssi"))
    return (per_run.join(registered, "device", "left_semi").join(hosts, "run_id").groupBy("device", "server_name")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("sightings").alias("sightings"),
                 (F.sum("total") / F.sum("sightings")).alias("mean_rssi"), F.max("best").alias("best_rssi"))
            .withColumn("place", F.rank().over(strongest).cast("bigint")))
