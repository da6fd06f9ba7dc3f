"""JSON document and JSON-lines sources: exact round trips."""

import json

import pytest

from leafwatch import schemas
from leafwatch.sources import documents
from tests.compare import diff, spark_rows

# Made-up registry documents for the test.
REGISTRY = [
    {"device": "5e:71:0c:93:aa:10", "location": "Attic window", "plant": "Chili no. 4", "zone": 31,
     "thresholdMoisture": 22, "thresholdFertilizer": 90, "active": True},
    {"device": "0b:00:00:00:00:0b", "location": "Kitchen", "plant": "Basil 'Genovese'", "zone": 2,
     "thresholdMoisture": 10, "thresholdFertilizer": 350, "active": False},
    {"device": None, "location": "Hall", "plant": "Fern", "zone": None,
     "thresholdMoisture": None, "thresholdFertilizer": None, "active": None},
]


def test_registry_documents_keep_array_order(spark, scratch):
    for i, chunk in enumerate([REGISTRY[:2], REGISTRY[2:]]):
        with open(f"{scratch}/devices_{i}.json", "w") as fh:
            json.dump(chunk, fh, indent=2)
    got = documents.scan_registry_documents(spark, f"{scratch}/devices_*.json")
    assert got.columns == schemas.DEVICES.fieldNames()
    rows = sorted((r["registry_pos"], r["device"], r["plant"]) for r in got.collect())
    assert rows == [(0, "5e:71:0c:93:aa:10", "Chili no. 4"),
                    (1, "0b:00:00:00:00:0b", "Basil 'Genovese'"), (2, None, "Fern")]


def test_schedule_documents(spark, scratch):
    docs = [{"schedule": 41, "hour": 21, "minute": 5, "name": "Late round", "active": False,
             "override": None},
            {"schedule": 42, "hour": 24, "minute": 0, "name": "Bad", "active": True,
             "override": False}]
    with open(f"{scratch}/schedules.json", "w") as fh:
        json.dump(docs, fh)
    got = {r["schedule"]: r["valid"] for r in
           documents.scan_schedule_documents(spark, f"{scratch}/schedules.json").collect()}
    assert got == {41: True, 42: False}


def test_polls_and_sightings_json_lines_round_trip(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    polls = spark.read.parquet(f"{data}/polls.parquet")
    hexed = polls.selectExpr(
        "*", "transform(characteristics, c -> named_struct('uuid', c.uuid, 'value', hex(c.value)))"
        " AS hex_chars").drop("characteristics").withColumnRenamed("hex_chars", "characteristics")
    hexed.write.json(f"{scratch}/polls_json")
    back = documents.read_polls_json(spark, f"{scratch}/polls_json")
    assert diff(spark_rows(back), spark_rows(polls.select(*schemas.POLLS.fieldNames()))) == ""
    sightings = spark.read.parquet(f"{data}/sightings.parquet")
    sightings.write.json(f"{scratch}/sightings_json")
    back = documents.read_sightings_json(spark, f"{scratch}/sightings_json")
    assert diff(spark_rows(back), spark_rows(sightings.select(*schemas.SIGHTINGS.fieldNames()))) == ""


def test_damaged_documents_fail(spark, scratch):
    with open(f"{scratch}/devices.json", "w") as fh:
        fh.write(json.dumps(REGISTRY)[:-40])  # cut off on purpose
    with pytest.raises(Exception):
        documents.scan_registry_documents(spark, f"{scratch}/devices.json").collect()
