"""Validation and decoding of the raw characteristic bytes of a poll.

Everything here is a per-row column expression, so it runs before any
shuffle; callers drop redelivered copies on the narrow result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafwatch.functions.binary import int16_le, uint8, uint16_le, uint32_le
from leafwatch.functions.timecols import plus_millis, plus_seconds

# Characteristic ids read by the collector (lower-case hex, no dashes).
FIRMWARE_UUID = "00001a0200001000800000805f9b34fb"
DATA_UUID = "00001a0100001000800000805f9b34fb"
MODE_UUID = "00001a0000001000800000805f9b34fb"
# Mode read-back that confirms realtime mode ("a0 1f").
REALTIME_ENABLE = bytes.fromhex("a01f")
# Shortest data payload that holds every measurement.
DATA_MIN_BYTES = 10
# The per-device poll deadline.
DEADLINE_MS = 60_000

POLL_COLUMNS = ["poll_id", "run_id", "device", "started_at", "read_at", "duration_ms",
                "error_stage"]

OUTCOMES = ["ok", "connect_error", "missing_characteristic", "short_payload",
            "mode_mismatch", "disconnect_error", "hung"]


def characteristic_value(uuid: str) -> Column:
    """Value of the first ``characteristics`` entry whose uuid equals ``uuid``.

    Null when the list is null, no entry has the uuid, or that entry's value
    is null.  ``characteristics.uuid`` and ``array_position`` keep this in
    generated code (no lambda).
    """
    position = F.array_position(F.col("characteristics.uuid"), uuid)
    return F.get(F.col("characteristics.value"), (position - 1).cast("int"))


def with_payloads(polls: DataFrame) -> DataFrame:
    """Poll columns plus the firmware, mode and data payloads (no copies dropped)."""
    return polls.select(*POLL_COLUMNS,
                        characteristic_value(FIRMWARE_UUID).alias("firmware"),
                        characteristic_value(MODE_UUID).alias("mode"),
                        characteristic_value(DATA_UUID).alias("data"))


def extract_payloads(polls: DataFrame) -> DataFrame:
    """One row per poll_id with its first firmware, mode and data values."""
    return with_payloads(polls).distinct()


def is_realtime(mode: Column) -> Column:
    return mode == F.lit(REALTIME_ENABLE)


def realtime_polls(payloads: DataFrame) -> DataFrame:
    """Polls whose mode read back exactly ``a0 1f``."""
    return payloads.filter(is_realtime(F.col("mode")))


def battery(firmware: Column) -> Column:
    """Battery level: firmware byte 0, unsigned; null when the payload is null or empty."""
    return F.when(F.length(firmware) >= 1, uint8(firmware, 0))


def measurements(data: Column, signed_temperature: bool = False) -> dict[str, Column]:
    """Temperature, lux, moisture and fertility from a data payload.

    Bytes 0-1 are the temperature in tenths (read unsigned unless
    ``signed_temperature``), 3-6 lux, 7 moisture and 8-9 fertility, all
    little-endian; byte 2 and bytes from 10 on are ignored.  A payload shorter
    than 10 bytes gives nulls: without the guard a short payload would decode
    silently to wrong values.
    """
    whole = F.length(data) >= DATA_MIN_BYTES
    raw_temperature = int16_le(data, 0) if signed_temperature else uint16_le(data, 0)
    return {
        "temperature": F.when(whole, raw_temperature.cast("double") / F.lit(10.0)),
        "lux": F.when(whole, uint32_le(data, 3)),
        "moisture": F.when(whole, uint8(data, 7)),
        "fertility": F.when(whole, uint16_le(data, 8)),
    }


def decode_battery(payloads: DataFrame) -> DataFrame:
    return payloads.select("poll_id", battery(F.col("firmware")).alias("battery")).distinct()


def decode_measurements(payloads: DataFrame, signed_temperature: bool = False) -> DataFrame:
    values = measurements(F.col("data"), signed_temperature)
    return payloads.select("poll_id", *[c.alias(n) for n, c in values.items()]).distinct()


def outcome() -> Column:
    """The one outcome of a poll, first rule that applies, in the collector's step order.

    A poll that never finished is 'hung'; then the connect error; then the
    firmware, mode and data checks as the collector reads them; then a failed
    disconnect; otherwise 'ok'.  Unknown error stages count as none.
    """
    firmware, mode, data = F.col("firmware"), F.col("mode"), F.col("data")
    stage = F.col("error_stage")
    return (F.when(F.col("duration_ms").isNull(), "hung")
            .when(stage == "connect", "connect_error")
            .when(firmware.isNull(), "missing_characteristic")
            .when(F.length(firmware) == 0, "short_payload")
            .when(mode.isNull(), "missing_characteristic")
            .when(~is_realtime(mode), "mode_mismatch")
            .when(data.isNull(), "missing_characteristic")
            .when(F.length(data) < DATA_MIN_BYTES, "short_payload")
            .when(stage == "disconnect", "disconnect_error")
            .otherwise("ok"))


def timeout_columns(deadline_ms: int = DEADLINE_MS) -> dict[str, Column]:
    """Deadline flags of a poll with an ``outcome`` column.

    ``timed_out``: never finished or took at least the deadline.  ``strike``:
    timed out, or a mode mismatch (it returns without stopping the deadline,
    while other errors stop it).  ``strike_at``: when the deadline fired.
    A late poll can be both 'ok' and timed out.
    """
    timed_out = F.col("duration_ms").isNull() | (F.col("duration_ms") >= deadline_ms)
    strike = timed_out | (F.col("outcome") == "mode_mismatch")
    return {
        "timed_out": timed_out,
        "strike": strike,
        "strike_at": F.when(strike, plus_seconds(F.col("started_at"), deadline_ms / 1000)),
    }


def poll_columns(polls: DataFrame, decode: bool = True, deadline_ms: int = DEADLINE_MS,
                 signed_temperature: bool = False) -> DataFrame:
    """Everything the jobs need from a poll: narrow expressions over each row, copies kept."""
    staged = with_payloads(polls).withColumn("outcome", outcome())
    columns = [*POLL_COLUMNS, "outcome",
               *[c.alias(n) for n, c in timeout_columns(deadline_ms).items()]]
    if decode:
        columns += [battery(F.col("firmware")).alias("battery"),
                    *[c.alias(n) for n, c in measurements(F.col("data"), signed_temperature).items()]]
    return staged.select(*columns)


def poll_facts(polls: DataFrame, decode: bool = True, deadline_ms: int = DEADLINE_MS,
               signed_temperature: bool = False) -> DataFrame:
    """Everything the jobs need from a poll, one row per poll_id.

    Payload extraction, classification, deadline flags and (optionally)
    decoding are narrow expressions over the raw row; the copies are dropped
    afterwards on this narrow form, so the shuffle carries a few dozen bytes
    per poll instead of the nested payload list.
    """
    return poll_columns(polls, decode, deadline_ms, signed_temperature).distinct()


def struck_polls(polls: DataFrame, deadline_ms: int = DEADLINE_MS) -> DataFrame:
    """The polls that count as a strike, with the columns evictions need (copies kept)."""
    staged = with_payloads(polls).withColumn("outcome", outcome())
    flags = timeout_columns(deadline_ms)
    return (staged.filter(flags["strike"])
            .select("poll_id", "run_id", "device", "started_at",
                    plus_seconds(F.col("started_at"), deadline_ms / 1000).alias("strike_at")))


def strike_polls(polls: DataFrame, deadline_ms: int = DEADLINE_MS) -> DataFrame:
    """The polls that count as a strike, one row per poll_id."""
    return struck_polls(polls, deadline_ms).distinct()


def poll_errors(polls: DataFrame) -> DataFrame:
    """The error line of every poll that failed, with the step that failed.

    A poll that never finished ends in no error.  The line is written when the
    poll gives up, also after its deadline.
    """
    staged = with_payloads(polls).withColumn("outcome", outcome())
    step = (F.when(F.col("outcome") == "connect_error", "connect")
            .when(F.col("outcome") == "mode_mismatch", "mode")
            .when(F.col("outcome") == "disconnect_error", "disconnect")
            .when(F.coalesce(F.length("firmware"), F.lit(0)) == 0, "firmware")
            .when(F.col("mode").isNull(), "mode").otherwise("data"))
    failed = (staged.filter(~F.col("outcome").isin("ok", "hung"))
              .select("poll_id", "run_id", "device",
                      plus_millis(F.col("started_at"), F.col("duration_ms")).alias("logged_at"),
                      "outcome", step.alias("step")).distinct())
    device = F.coalesce(F.col("device"), F.lit(""))
    message = F.when(F.col("outcome") == "mode_mismatch",
                     F.concat(device, F.lit(" failed to update to realtime mode"))
                     ).otherwise(F.concat(device, F.lit(" failed at step "), F.col("step")))
    return failed.withColumn("message", message)


def classify_polls(facts: DataFrame) -> DataFrame:
    return facts.select("poll_id", "run_id", "device", "started_at", "outcome")


def flag_timeouts(facts: DataFrame) -> DataFrame:
    return facts.select("poll_id", "run_id", "device", "started_at", "outcome",
                        "timed_out", "strike", "strike_at")
