"""From classified, decoded polls to stored readings and quarantined rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafwatch.functions.timecols import utc_date, utc_iso_millis
from leafwatch.schemas import READING_COLUMNS

ENRICH_COLUMNS = ["registry_pos", "location", "plant", "zone", "thresholdMoisture",
                  "thresholdFertilizer"]
MEASUREMENTS = ["battery", "temperature", "lux", "moisture", "fertility"]
# The reading's fields in the order the collector builds its document.
DOCUMENT_FIELDS = ["time", "device", "location", "plant", "zone", "thresholdMoisture",
                   "thresholdFertilizer", "battery", "temperature", "lux", "moisture",
                   "fertility"]


def _registry_side(expected: DataFrame) -> DataFrame:
    return expected.select("run_id", "device", *ENRICH_COLUMNS, F.lit(True).alias("_expected"))


def enrich_polls(facts: DataFrame, expected: DataFrame) -> DataFrame:
    """Polls of an expected (run_id, device) with that registry row's fields.

    Addresses compare exactly and a null address matches nothing.  Spark picks
    a broadcast or a sort-merge join from the measured size of ``expected``,
    which grows with the number of runs.
    """
    return (facts.join(_registry_side(expected), ["run_id", "device"])
            .drop("_expected"))


def registry_defaults() -> list:
    """Registry fields with the collector's defaults: '' for text, 0 for numbers."""
    return [F.coalesce(F.col("device"), F.lit("")).alias("device"),
            F.coalesce(F.col("location"), F.lit("")).alias("location"),
            F.coalesce(F.col("plant"), F.lit("")).alias("plant"),
            F.coalesce(F.col("zone"), F.lit(0)).alias("zone"),
            F.coalesce(F.col("thresholdMoisture"), F.lit(0)).alias("thresholdMoisture"),
            F.coalesce(F.col("thresholdFertilizer"), F.lit(0)).alias("thresholdFertilizer")]


def shape_readings(enriched: DataFrame) -> DataFrame:
    """The twelve-field reading of every enriched poll, whatever its outcome."""
    return enriched.select("poll_id", F.col("read_at").alias("time"), *registry_defaults(),
                           *MEASUREMENTS, "outcome")


def split_polls(facts: DataFrame, expected: DataFrame) -> DataFrame:
    """Every poll once, with its reading fields or the reason it gives none.

    One left join serves both outputs: ``reason`` is null for a reading, else
    the outcome when not 'ok', 'not_expected' when the run does not expect the
    device, or 'no_time' when the clock was never read.  Timed-out polls that
    succeeded are readings: a late result is still saved.
    """
    joined = facts.join(_registry_side(expected), ["run_id", "device"], "left")
    reason = (F.when(F.col("outcome") != "ok", F.col("outcome"))
              .when(F.col("_expected").isNull(), "not_expected")
              .when(F.col("read_at").isNull(), "no_time"))
    return joined.withColumn("reason", reason)


def readings_of(split: DataFrame) -> DataFrame:
    """Reading rows (contract columns plus started_at, duration_ms and timed_out for reports)."""
    rows = split.filter(F.col("reason").isNull())
    return rows.select(F.col("read_at").alias("time"), *registry_defaults(), *MEASUREMENTS,
                       "run_id", "poll_id", utc_date(F.col("read_at")).alias("reading_date"),
                       "started_at", "duration_ms", "timed_out")


def readings_columns(readings: DataFrame) -> DataFrame:
    return readings.select(*READING_COLUMNS)


def rejects_of(split: DataFrame) -> DataFrame:
    """Polls that give no reading, with the reason, for the quarantine table."""
    return (split.filter(F.col("reason").isNotNull())
            .select("poll_id", "run_id", "device", "started_at", "reason",
                    utc_date(F.col("started_at")).alias("poll_date")))


def late_readings(readings: DataFrame) -> DataFrame:
    """Readings kept although their poll passed the deadline."""
    return readings.filter("timed_out").select("poll_id", "run_id", "device", "time",
                                               "duration_ms")


def latest_readings(readings: DataFrame) -> DataFrame:
    """The most recent reading of every sensor (latest time, then highest poll_id).

    A maximum of a struct: partial aggregation map-side, no ranking window.
    """
    latest = F.max(F.struct("time", "poll_id", "run_id", *MEASUREMENTS)).alias("r")
    return (readings.groupBy("device").agg(latest)
            .select("device", "r.poll_id", "r.run_id", "r.time", *[f"r.{m}" for m in MEASUREMENTS]))


def reading_documents(readings: DataFrame) -> DataFrame:
    """Each reading as the JSON document the collector inserts."""
    fields = [utc_iso_millis(F.col("time")).alias("time")] + [F.col(c) for c in DOCUMENT_FIELDS[1:]]
    return readings.select("poll_id", F.to_json(F.struct(*fields)).alias("document"))


def daily_reading_volume(readings: DataFrame) -> DataFrame:
    """Readings and runs per device and day (a full day of sweeps is 72)."""
    return (readings.groupBy("reading_date", "device")
            .agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("run_id").alias("runs")))
