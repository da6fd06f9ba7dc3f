"""Declared schemas of the collector logs and of the tables the jobs write.

Every read uses one of these; nothing is inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Sensor registry: one row per registry document; registry_pos orders it.
DEVICES = _schema(
    ("device", StringType()),
    ("location", StringType()),
    ("plant", StringType()),
    ("zone", IntegerType()),
    ("thresholdMoisture", IntegerType()),
    ("thresholdFertilizer", IntegerType()),
    ("active", BooleanType()),
    ("registry_pos", LongType()),
)

# Watering schedules; loaded and checked, not used by other jobs.
SCHEDULES = _schema(
    ("schedule", IntegerType()),
    ("hour", IntegerType()),
    ("minute", IntegerType()),
    ("name", StringType()),
    ("active", BooleanType()),
    ("override", BooleanType()),
)

# One row per collector process lifetime.
RUNS = _schema(
    ("run_id", LongType()),
    ("zones", StringType()),
    ("run_started_at", TimestampType()),
    ("server_name", StringType()),
)

# Advertisements heard by collectors.
SIGHTINGS = _schema(
    ("sighting_id", LongType()),
    ("run_id", LongType()),
    ("seen_at", TimestampType()),
    ("peripheral_id", StringType()),
    ("service_uuids", ArrayType(StringType())),
    ("rssi", IntegerType()),
    ("local_name", StringType()),
)

CHARACTERISTIC = _schema(("uuid", StringType()), ("value", BinaryType()))

# One row per connection attempt to a bound sensor, with the raw bytes read.
POLLS = _schema(
    ("poll_id", LongType()),
    ("run_id", LongType()),
    ("device", StringType()),
    ("started_at", TimestampType()),
    ("read_at", TimestampType()),
    ("duration_ms", LongType()),
    ("error_stage", StringType()),
    ("characteristics", ArrayType(CHARACTERISTIC)),
)

# The twelve-field reading, plus run, poll and the partition date.
READINGS = _schema(
    ("time", TimestampType()),
    ("device", StringType()),
    ("location", StringType()),
    ("plant", StringType()),
    ("zone", IntegerType()),
    ("thresholdMoisture", IntegerType()),
    ("thresholdFertilizer", IntegerType()),
    ("battery", IntegerType()),
    ("temperature", DoubleType()),
    ("lux", LongType()),
    ("moisture", IntegerType()),
    ("fertility", IntegerType()),
    ("run_id", LongType()),
    ("poll_id", LongType()),
    ("reading_date", DateType()),
)

READING_COLUMNS = [f.name for f in READINGS.fields]

# Polls that gave no reading, with the reason.
REJECTED_POLLS = _schema(
    ("poll_id", LongType()),
    ("run_id", LongType()),
    ("device", StringType()),
    ("started_at", TimestampType()),
    ("reason", StringType()),
    ("poll_date", DateType()),
)
