"""Soil moisture a day ahead.

A forecast lies between what the sensor read last, on which its plant may have drawn since, and
the sensor's usual level.  How far ahead it looks decides which of the two tells more.  That is
learned from the past: every way in ``WAYS`` forecasts readings that are already known, and for
each distance in time the way with the smallest mean error is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafwatch.functions.timecols import MICROS_PER_DAY, utc_date
from leafwatch.operators.sequences import previous_value

MICROS_PER_HOUR = MICROS_PER_DAY // 24
#: Weight of the last reading against the usual level, and whether the soil goes on drying.
WAYS = [(weight, drying) for weight in (1.0, 0.75, 0.5, 0.25, 0.0) for drying in (False, True) if weight or not drying]
#: Repeating the last reading is given up only for a way whose error is smaller by this factor.
CLEARLY = 0.98


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def distance(hours: Column) -> Column:
    """Forecasts that look about equally far ahead share a distance, which doubles from one to the next."""
    return F.floor(F.log2(F.greatest(hours, F.lit(1 / 64)))).cast("int")


def ways(last: Column, hours: Column, level: Column, rate: Column) -> list[Column]:
    """The forecast of each of the ``WAYS``; without a usual level or drying rate the last reading stands."""
    dried = F.greatest(last + F.coalesce(rate, F.lit(0.0)) * hours, F.lit(0.0))
    level = F.coalesce(level, last)
    return [weight * (dried if drying else last.cast("double")) + (1 - weight) * level for weight, drying in WAYS]


def forecast_moisture(readings: DataFrame) -> DataFrame:
    """Up to two forecasts per sensor from ``readings`` (device, time, poll_id, moisture, thresholdMoisture).

    ``next_day`` looks 24 hours beyond the sensor's last reading.  ``held_out`` is for the time of
    that reading, made as if no sensor's last reading were known, so that the two can be compared;
    a sensor with readings at one time only has none.  ``dry`` tells whether the forecast is below the
    plant's threshold.  Of readings at the same time the one with the greatest poll_id counts.
    """
    series = (readings.groupBy("device", "time")
              .agg(F.max(F.struct("poll_id", "moisture", "thresholdMoisture")).alias("r"))
              .select("device", "time", F.col("r.moisture").alias("moisture"), F.col("r.thresholdMoisture").alias("threshold"))
              .withColumn("reading", F.struct("time", "moisture")))
    steps = previous_value(series, ["device"], ["time"], "time", "reading", "before")
    change = F.col("moisture") - F.col("before.moisture")
    # What a step adds to the sums from which its sensor's drying rate comes; watering adds nothing.
    steps = (steps.withColumn("hours", hours_between(F.col("before.time"), F.col("time")))
             .withColumn("fall", F.when(change <= 0, change).otherwise(0))
             .withColumn("fall_hours", F.when(change <= 0, F.col("hours")).otherwise(0.0)))
    parts = ["moisture", "fall", "fall_hours"]
    sensors = (steps.groupBy("device")
               .agg(F.count("*").alias("n"), *[F.sum(c).alias(f"all_{c}") for c in parts],
                    F.max(F.struct("time", "threshold", "before", "hours", *parts)).alias("last")))

    def usual(left_out: list[str]) -> tuple[Column, Column]:
        """A sensor's mean moisture and hourly change while drying, without the readings in ``left_out``."""
        total, fall, fall_hours = (F.col(f"all_{c}") - sum((F.col(f"{row}.{c}") for row in left_out), F.lit(0))
                                   for c in parts)
        count = F.col("n") - len(left_out)
        return F.when(count > 0, total / count), F.when(fall_hours > 1e-6, fall / fall_hours)

    # Known readings to forecast: from each reading to the next, and from the end of a day to that of the next day.
    days = (series.groupBy("device", utc_date(F.col("time")).alias("day")).agg(F.max("reading").alias("reading"))
            .withColumn("before", F.lag("reading").over(Window.partitionBy("device").orderBy("day")))
            .select("device", "reading.*", "before", F.lit(0).alias("fall"), F.lit(0.0).alias("fall_hours"))
            .withColumn("hours", hours_between(F.col("before.time"), F.col("time"))))
    columns = ["before", "time", "hours", *parts]
    known = (steps.select("device", F.struct(*columns).alias("step"))
             .unionByName(days.select("device", F.struct(*columns).alias("step")))
             .where("step.before is not null").join(sensors, "device").where(F.col("step.time") < F.col("last.time")))
    tried = ways(F.col("step.before.moisture"), F.col("step.hours"), *usual(["last", "step"]))
    errors = known.groupBy(distance(F.col("step.hours")).alias("distance")).agg(
        *[F.avg(F.abs(way - F.col("step.moisture"))).alias(f"error_{k}") for k, way in enumerate(tried)])
    best = errors.select("distance", F.array_min(F.array(*[
        F.struct((F.col(f"error_{k}") * (CLEARLY if k == 0 else 1)).alias("error"), F.lit(k).alias("way"))
        for k in range(len(WAYS))]))["way"].alias("way"))

    def target(name: str, at: Column, last: Column, hours: Column, left_out: list[str]) -> Column:
        return F.struct(F.lit(name).alias("target"), at.alias("forecast_at"), hours.alias("hours"),
                        F.array(*ways(last, hours, *usual(left_out))).alias("ways"))

    last = F.col("last")
    targets = F.array(
        target("next_day", F.timestamp_micros(F.unix_micros(last["time"]) + MICROS_PER_DAY), last["moisture"],
               F.lit(24.0), []),
        F.when(last["before"].isNotNull(),
               target("held_out", last["time"], last["before"]["moisture"], last["hours"], ["last"])))
    found = (sensors.select("device", last["threshold"].alias("threshold"), F.explode(targets).alias("t"))
             .where("t is not null").select("device", "threshold", "t.*").withColumn("distance", distance(F.col("hours")))
             .join(best, "distance", "left"))
    moisture = F.get("ways", F.coalesce("way", F.lit(0)))
    return found.select("device", "target", "forecast_at", moisture.alias("moisture"),
                        (moisture < F.col("threshold")).alias("dry"))
