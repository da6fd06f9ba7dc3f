"""Small made-up collector logs written as Parquet tables for rule tests.

All rows here are invented for the tests: addresses, places and payloads.
"""

from __future__ import annotations

import datetime as dt

from leafwatch import schemas

T0 = dt.datetime(2026, 5, 1, 8, 0, tzinfo=dt.timezone.utc)
MODE_OK = bytes.fromhex("a01f")
DATA_OK = bytes.fromhex("EA0000D20400002A5E01")
FIRMWARE = bytes.fromhex("572b332e33")
FW_UUID = "00001a0200001000800000805f9b34fb"
MODE_UUID = "00001a0000001000800000805f9b34fb"
DATA_UUID = "00001a0100001000800000805f9b34fb"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def device(addr, zone=1, pos=1, active=True, location="bench", plant="fern", tm=15, tf=None):
    return (addr, location, plant, zone, tm, tf, active, pos)


def run(run_id, zones="1", start=T0):
    return (run_id, zones, start, "collector-a")


def sighting(sid, run_id, seconds, addr, services=("fe95",)):
    return (sid, run_id, at(seconds), addr, list(services) if services is not None else None,
            -60, None)


def poll(pid, run_id, addr, seconds, duration_ms=2000, error_stage=None, firmware=FIRMWARE,
         mode=MODE_OK, data=DATA_OK, read_after_s=1.0):
    chars = []
    if firmware is not None:
        chars.append((FW_UUID, firmware))
    if mode is not None:
        chars.append((MODE_UUID, mode))
    if data is not None:
        chars.append((DATA_UUID, data))
    read_at = at(seconds + read_after_s) if read_after_s is not None else None
    return (pid, run_id, addr, at(seconds), read_at, duration_ms, error_stage, chars)


def write_logs(spark, folder, devices=(), runs=(), sightings=(), polls=(), schedules=()):
    tables = {"devices": (devices, schemas.DEVICES), "runs": (runs, schemas.RUNS),
              "sightings": (sightings, schemas.SIGHTINGS), "polls": (polls, schemas.POLLS),
              "schedules": (schedules, schemas.SCHEDULES)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
