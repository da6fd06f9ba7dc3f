"""JSON-line logs: exact events, damaged lines with their text and a reason."""

import pytest
from pyspark.sql import functions as F

from leafwatch import schemas
from leafwatch.plans import queries
from leafwatch.sources import json_lines
from leafwatch.streaming import jobs
from tests.compare import diff, spark_rows

# Made-up lines for the test, most of them damaged on purpose.
START = '"poll_id": 1, "run_id": 2, "started_at": "2026-04-01T00:00:00.123Z"'
GOOD = [f"{{{START}}}", f' {{{START}, "other": [1]}}\r', f'{{{START}, "characteristics": [null, {{"uuid": null, "value": ""}}]}}',
        f'{{{START}, "device": null, "characteristics": []}}', f'{{{START}, "device": "\\u00e9 \\n"}}']
NOT_ONE = ["", "null", "5", '{"poll_id": 1, "run_id":', f"[{{{START}}}]", f"{{{START}}} {{{START}}}",
           f"{{{START}}}, {{{START}}}", f"{{{START}}} x"]
WRONG = [START.replace("2,", '"x",'), START.replace("2,", "2.5,"), START.replace("2026-", "twenty"),
         START.replace('"2026-04-01T00:00:00.123Z"', "7"), START + ', "device": 5', START + ', "characteristics": {}',
         START + ', "characteristics": [{"uuid": 5}]', START + ', "characteristics": [{"value": "0g"}]',
         START + ', "characteristics": ["a"]']
WITHOUT = {'"run_id": 2, "started_at": "2026-04-01"': "without poll_id", '"poll_id": 1': "without run_id, started_at",
           '"poll_id": 1, "run_id": null, "started_at": "2026-04-01"': "without run_id"}


def test_each_damaged_line_has_a_reason(spark):
    want = {line: None for line in GOOD} | {line: "not one JSON object" for line in NOT_ONE}
    want |= {f"{{{line}}}": "a value has the wrong type" for line in WRONG}
    want |= {f"{{{line}}}": reason for line, reason in WITHOUT.items()}
    table = spark.createDataFrame([(k,) for k in want], "value string")
    rows = json_lines.parse_lines(table, schemas.POLLS, ("poll_id", "run_id", "started_at")).collect()
    assert {r.line: r.reason for r in rows if r.reason} == {k: v for k, v in want.items() if v}
    good = [r for r in rows if not r.reason]
    assert [r.line for r in good] == [None] * len(GOOD) and {r.run_id for r in good} == {2}
    assert good[2].characteristics == [None, (None, b"")] and good[3].characteristics == []
    assert good[0].characteristics is None and good[4].device == "é \n"
    assert all(v is None for r in rows if r.reason for v in r[:8])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_lines_equal_the_tables(spark, data_root, scratch, folder):
    data = f"{data_root}/{folder}"
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    hexed = F.transform("characteristics", lambda c: F.struct(c["uuid"].alias("uuid"), F.hex(c["value"]).alias("value")))
    for table, schema, load in [("polls", schemas.POLLS, jobs.load_polls_json),
                                ("sightings", schemas.SIGHTINGS, jobs.load_sightings_json)]:
        rows = spark.read.schema(schema).parquet(f"{data}/{table}.parquet")
        if table == "polls":
            rows = rows.withColumn("characteristics", hexed)
        lines = rows.select(F.to_json(F.struct(*schema.fieldNames()), exact).alias("value"))
        base = f"{scratch}/{table}"
        for part in range(2):
            half = lines.where(F.pmod(F.xxhash64("value"), F.lit(2)) == part)
            broken = spark.createDataFrame([(f"{{broken {part}",), ("{",)], "value string")
            half.unionByName(broken).repartition(2).write.text(f"{base}/landing/{part}")
            load(spark, f"{base}/landing/*", f"{base}/out", f"{base}/checkpoint", max_files_per_trigger=1).awaitTermination()
        found = jobs.loaded_json(spark, schema, f"{base}/out")
        assert sorted(r.line for r in found.where("reason is not null").collect()) == ["{", "{", "{broken 0", "{broken 1"]
        good = found.where("reason is null").select(*schema.fieldNames())
        assert diff(spark_rows(good), spark_rows(getattr(queries, f"scan_{table}")(spark, data))) == "", table
