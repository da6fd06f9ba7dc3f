"""The collector's log, rebuilt from the fleet's logs.

A collector's observable output besides the readings it stores is its log:
unknown devices heard, sensors bound, scans that found everything or gave up,
devices still missing after each attempt, polls that failed to enter
realtime mode, deadline strikes, and saves.  ``collector_log`` rebuilds
those lines for every run at once, with the time each line is written and
its level, as one union of narrow projections of the derived tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafwatch.functions.text import device_label, zone_list_text
from leafwatch.functions.timecols import plus_millis

LOG_COLUMNS = ["run_id", "logged_at", "level", "event", "source_id", "message"]


def _line(df: DataFrame, logged_at, level: str, event: str, source_id, message) -> DataFrame:
    return df.select("run_id", logged_at.alias("logged_at"), F.lit(level).alias("level"),
                     F.lit(event).alias("event"), source_id.cast("bigint").alias("source_id"),
                     message.alias("message"))


def collector_log(runs: DataFrame, counts: DataFrame, unassigned: DataFrame,
                  intervals: DataFrame, rounds: DataFrame, attempt_log: DataFrame,
                  errors: DataFrame, expected: DataFrame, alerts: DataFrame,
                  readings: DataFrame) -> DataFrame:
    """Every line the collectors of the fleet log, per run, in time order when sorted.

    ``counts`` is ``device_counts``; ``attempt_log`` is ``attempt_missing_log``;
    ``alerts`` is ``timeout_alerts``; ``errors`` is ``poll_errors``.  A run that selects no
    device never scans, so it logs nothing but that.  A reading is saved, and an error logged,
    when its poll ends.
    """
    null_id = F.lit(None)
    no_devices = (counts.filter("no_devices").join(runs.select("run_id", "zones",
                                                               "run_started_at"), "run_id"))
    registry = expected.select("run_id", "device", "location", "plant")
    bound = intervals.join(registry, ["run_id", "device"])
    heard = unassigned.join(counts.filter("NOT no_devices").select("run_id"), "run_id", "left_semi")
    lines = [
        _line(no_devices, F.col("run_started_at"), "error", "no_devices", null_id,
              F.concat(F.lit("No devices assigned to zone "), zone_list_text(F.col("zones")))),
        _line(heard, F.col("seen_at"), "info", "unassigned", F.col("sighting_id"),
              F.col("message")),
        _line(bound, F.col("bound_at"), "info", "found", F.col("sighting_id"),
              F.concat(F.lit("Found peripheral: "),
                       device_label(F.col("location"), F.col("plant"), F.col("device")))),
        _line(rounds.filter(F.col("status") == "complete"), F.col("ended_at"), "info",
              "found_all", null_id, F.lit("Found all devices")),
        _line(attempt_log, F.col("logged_at"), "error", "not_found", null_id, F.col("message")),
        _line(rounds.filter(F.col("status") == "exhausted"), F.col("ended_at"), "error",
              "retry_limit", null_id,
              F.lit("Max discovery retry hit. Processing found peripheral(s)")),
        errors.select("run_id", "logged_at", F.lit("error").alias("level"),
                      F.col("outcome").alias("event"), F.col("poll_id").alias("source_id"),
                      "message"),
        _line(alerts, F.col("strike_at"), "error", "strike", F.col("poll_id"), F.col("message")),
        _line(readings, plus_millis(F.col("started_at"), F.col("duration_ms")), "info", "saved", F.col("poll_id"),
              F.concat(F.lit("Saved data: "),
                       device_label(F.col("location"), F.col("plant"), F.col("device")))),
    ]
    out = lines[0]
    for part in lines[1:]:
        out = out.unionByName(part)
    return out
