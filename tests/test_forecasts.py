"""Moisture forecasts: shape on all sensors, and accuracy on readings held out."""

import datetime as dt

import numpy as np
import pytest

from leafwatch.operators.forecasts import forecast_moisture
from leafwatch.plans import queries

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
SCHEMA = "device string, time timestamp, poll_id long, moisture int, thresholdMoisture int"


def errors(spark, readings):
    """Mean errors of the held-out forecasts and of repeating the latest moisture from before."""
    rows = readings.select("device", "time", "poll_id", "moisture").toPandas().sort_values(["device", "time", "poll_id"])
    rows = rows.drop_duplicates(["device", "time"], keep="last")
    rows["before"] = rows.groupby("device")["moisture"].shift()
    last = rows.drop_duplicates("device", keep="last").dropna().set_index("device")
    found = forecast_moisture(readings).where("target = 'held_out'").toPandas().set_index("device")
    assert set(found.index) == set(last.index)
    assert (found["forecast_at"] == last["time"].reindex(found.index)).all()
    return (found["moisture"] - last["moisture"]).abs().mean(), (last["before"] - last["moisture"]).abs().mean()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_worse_than_the_last_reading(spark, data_root, folder):
    readings = spark.createDataFrame(queries.ingest_readings(spark, f"{data_root}/{folder}")
                                     .select("device", "time", "poll_id", "moisture", "thresholdMoisture").toPandas(), SCHEMA)
    forecast, repeated = errors(spark, readings)
    assert forecast <= repeated
    rows = forecast_moisture(readings)
    assert rows.where("moisture is null or isnan(moisture) or dry is null or forecast_at is null").count() == 0
    assert rows.where("target = 'next_day'").count() == readings.select("device").distinct().count()


def test_drying_soil(spark):
    """Made-up plants that dry at their own pace, read every four hours and watered each week."""
    rows = []
    for plant, rate in enumerate(np.linspace(1, 5, 40)):
        for k in range(6 * 20 + plant):
            days = k / 6
            rows.append((f"s{plant}", T0 + dt.timedelta(days=days), k, int(60 - rate * (days % 7)), 40))
    readings = spark.createDataFrame(rows, SCHEMA)
    forecast, repeated = errors(spark, readings)
    assert forecast <= repeated
    got = {r.device: r for r in forecast_moisture(readings).where("target = 'next_day'").collect()}
    fast = got["s36"]  # read last on its sixth day, when it had lost over a third of its water
    last = [r for r in rows if r[0] == "s36"][-1]
    assert fast.forecast_at.timestamp() == last[1].timestamp() + 86400
    assert last[3] - 7 < fast.moisture < last[3] - 2 and fast.dry == (fast.moisture < 40)


def test_few_readings(spark):
    """One reading only, two at the same time, and two at different times."""
    readings = spark.createDataFrame([("one", T0, 1, 30, 30), ("tie", T0, 1, 10, 50), ("tie", T0, 2, 20, 20),
                                      ("two", T0, 1, 10, 15), ("two", T0 + dt.timedelta(hours=1), 2, 20, 15)], SCHEMA)
    got = {(r.device, r.target): (r.moisture, r.dry) for r in forecast_moisture(readings).collect()}
    assert got == {("one", "next_day"): (30, False), ("tie", "next_day"): (20, False),
                   ("two", "next_day"): (20, False), ("two", "held_out"): (10, True)}
    assert forecast_moisture(readings.limit(0)).count() == 0
