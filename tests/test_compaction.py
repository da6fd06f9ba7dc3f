"""Merging small files: every reading once, nothing lost when a run breaks off."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from leafwatch.sources import compaction

SCHEMA = "id long, note string, value double, day date"
DAYS = 5


def visible(path):
    """Size and time of every data file that readers see, by partition."""
    found = {}
    for part in os.listdir(path):
        if part.startswith("day="):
            files = [f"{path}/{part}/{n}" for n in os.listdir(f"{path}/{part}") if n.endswith(".parquet")]
            found[part] = {f: (os.path.getsize(f), os.path.getmtime(f)) for f in files}
    return found


@pytest.fixture()
def table(spark, scratch):
    """A table appended to in eight batches; one day has no date, one day's rows are in one file."""
    path = f"{scratch}/table"
    day = F.when(F.col("id") % DAYS > 0, F.date_add(F.lit(dt.date(2026, 4, 1)), (F.col("id") % DAYS).cast("int")))
    rows = spark.range(8000).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("é "), "id")).alias("note"),
                                    (F.col("id") / 7).alias("value"), day.alias("day"))
    for batch in range(8):
        rows.where((F.col("id") % 8 == batch)).repartition(3).write.mode("append").partitionBy("day").parquet(path)
    spark.createDataFrame([(-1, None, None, dt.date(2026, 5, 1))], SCHEMA).write.mode("append").partitionBy("day").parquet(path)
    return path


def rows_of(spark, path):
    schema = spark.createDataFrame([], SCHEMA).schema
    return sorted(map(tuple, spark.read.schema(schema).parquet(path).collect()), key=repr), schema


def test_every_day_becomes_one_file_and_a_second_run_changes_none(spark, table):
    before, schema = rows_of(spark, table)
    old = visible(table)
    assert all(len(files) > 1 for part, files in old.items() if part != "day=2026-05-01")
    assert compaction.compact(spark, table, schema, "day") == sum(len(f) for f in old.values() if len(f) > 1)
    new = visible(table)
    assert set(new) == set(old) and all(len(files) == 1 for files in new.values())
    assert new["day=2026-05-01"] == old["day=2026-05-01"]
    assert rows_of(spark, table)[0] == before
    assert compaction.compact(spark, table, schema, "day") == 0
    assert visible(table) == new


def test_large_days_keep_files_of_half_the_target(spark, table):
    before, schema = rows_of(spark, table)
    target = 12_000
    compaction.compact(spark, table, schema, "day", target)
    sizes = [sorted(size for size, _ in files.values()) for files in visible(table).values()]
    assert any(len(s) > 1 for s in sizes)
    for size in sizes:
        assert len(size) == 1 if sum(size) < target else all(s >= target / 2 for s in size[1:])
    assert rows_of(spark, table)[0] == before
    assert compaction.compact(spark, table, schema, "day", target) == 0


@pytest.mark.parametrize("moves", [0, 1, 7, 60])
def test_a_broken_off_run_loses_nothing_and_is_completed(spark, table, monkeypatch, moves):
    before, schema = rows_of(spark, table)
    move, done = compaction.Folder.move, []

    def breaking(self, source, target):
        if len(done) == moves:
            raise OSError("made up for the test: the run dies")
        done.append(source)
        move(self, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(compaction.Folder, "move", breaking)
        with pytest.raises(OSError):
            compaction.compact(spark, table, schema, "day")
    assert set(rows_of(spark, table)[0]) == set(before)
    spark.createDataFrame([(-2, "appended since", None, dt.date(2026, 4, 2))], SCHEMA) \
        .write.mode("append").partitionBy("day").parquet(table)
    compaction.compact(spark, table, schema, "day")
    assert rows_of(spark, table)[0] == sorted([*before, (-2, "appended since", None, dt.date(2026, 4, 2))], key=repr)
    assert all(len(files) == 1 for files in visible(table).values())


def test_changed_rows_keep_the_old_files(spark, table, monkeypatch):
    before, schema = rows_of(spark, table)
    old = visible(table)
    right = compaction.fingerprints
    monkeypatch.setattr(compaction, "fingerprints", lambda rows, by: right(
        rows.where("id <> 77") if any("merged" in f for f in rows.inputFiles()) else rows, by))
    with pytest.raises(compaction.RowsChanged, match="2026-04-03"):
        compaction.compact(spark, table, schema, "day")
    assert visible(table) == old and rows_of(spark, table)[0] == before
