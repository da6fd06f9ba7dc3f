"""Streaming jobs over the sighting and poll logs.

``runs`` and ``devices`` are static: each job takes one snapshot of them when
it starts (written below ``spark.checkpoint.dir``).  Output folders and the
stream checkpoint are given by the caller; a restart with the same checkpoint
resumes after the last committed micro-batch, and the writers below make a
replayed micro-batch harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from leafwatch import schemas
from leafwatch.functions.timecols import utc_date
from leafwatch.operators import discovery, health, payloads, readings, registry, reports
from leafwatch.session import snapshot_table, working_table
from leafwatch.sources import json_lines
from leafwatch.sources.sinks import ensure_table, read_output
from leafwatch.streaming.io import (
    append_batch,
    append_new,
    append_version,
    batch_rows,
    current_copy,
    in_partitions,
    newest_rows,
    partition_values,
    replace_copy,
    stream_polls,
    stream_sightings,
    stream_table,
    versioned,
)


def _schema(*fields) -> StructType:
    s = StructType()
    for name, dtype in fields:
        s = s.add(name, dtype, True)
    return s


SCAN_ATTEMPTS = _schema(("sighting_id", LongType()), ("run_id", LongType()),
                        ("seen_at", TimestampType()), ("peripheral_id", StringType()),
                        ("round", IntegerType()), ("attempt", IntegerType()),
                        ("offset_ms", LongType()), ("seen_date", DateType()))
UNASSIGNED = _schema(("sighting_id", LongType()), ("run_id", LongType()),
                     ("seen_at", TimestampType()), ("peripheral_id", StringType()),
                     ("round", IntegerType()), ("attempt", IntegerType()),
                     ("message", StringType()), ("seen_date", DateType()))
# Event logs, partitioned by the start date of the run they belong to.
ACCEPTED_LOG = _schema(("sighting_id", LongType()), ("run_id", LongType()),
                       ("seen_at", TimestampType()), ("peripheral_id", StringType()),
                       ("round", IntegerType()), ("attempt", IntegerType()),
                       ("offset_ms", LongType()), ("run_started_at", TimestampType()),
                       ("run_date", DateType()))
POLL_LOG = _schema(("poll_id", LongType()), ("run_id", LongType()), ("device", StringType()),
                   ("started_at", TimestampType()), ("read_at", TimestampType()),
                   ("duration_ms", LongType()), ("error_stage", StringType()),
                   ("outcome", StringType()), ("timed_out", BooleanType()),
                   ("strike", BooleanType()), ("strike_at", TimestampType()),
                   ("run_date", DateType()))
DISTINCT_SIGHTINGS = _schema(("run_id", LongType()), ("round", IntegerType()),
                             ("attempt", IntegerType()), ("peripheral_id", StringType()),
                             ("first_seen_at", TimestampType()), ("sighting_id", LongType()),
                             ("sightings", LongType()), ("run_date", DateType()))
POLL_CYCLES = _schema(("run_id", LongType()), ("cycle", LongType()),
                      ("cycle_start", TimestampType()),
                      *[(n, LongType()) for n in ["polls", "ok", "connect_error",
                                                  "missing_characteristic", "short_payload",
                                                  "mode_mismatch", "disconnect_error", "hung",
                                                  "timed_out", "strikes"]],
                      ("run_date", DateType()))
DISCOVERY_ROUNDS = _schema(("run_id", LongType()), ("round", IntegerType()),
                           ("status", StringType()), ("attempts", IntegerType()),
                           ("ended_at", TimestampType()), ("expected", LongType()),
                           ("bound", LongType()), ("missing", LongType()),
                           ("run_date", DateType()))
STATE_CHANGES = _schema(("run_id", LongType()), ("device", StringType()),
                        ("event", StringType()), ("event_at", TimestampType()),
                        ("source_id", LongType()), ("strikes", LongType()),
                        ("run_date", DateType()))
LATEST_READINGS = _schema(("device", StringType()), ("poll_id", LongType()),
                          ("run_id", LongType()), ("time", TimestampType()),
                          ("battery", IntegerType()), ("temperature", DoubleType()),
                          ("lux", LongType()), ("moisture", IntegerType()),
                          ("fertility", IntegerType()))
WRITE_TOTALS = _schema(("batch", LongType()), ("saved", LongType()), ("doubled", LongType()),
                       ("lost", LongType()))


@dataclass
class Registry:
    """One snapshot of the static tables for the life of a streaming job."""

    runs: DataFrame
    expected: DataFrame

    @classmethod
    def snapshot(cls, runs: DataFrame, devices: DataFrame) -> "Registry":
        """Write runs and the expected devices once below the shared folder."""
        spark = runs.sparkSession
        runs = snapshot_table(spark, runs, "runs-snapshot")
        expected = registry.expected_devices(registry.zone_tokens(runs), devices)
        return cls(runs=runs, expected=snapshot_table(spark, expected, "registry-snapshot"))

    def run_dates(self) -> DataFrame:
        return self.runs.select("run_id", "run_started_at",
                                utc_date(F.col("run_started_at")).alias("run_date"))


def start_stream(stream: DataFrame, process, checkpoint: str, available_now: bool,
                 name: str, output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).outputMode(output_mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="20 minutes")
    return writer.start()


# Readings.
def ingest_readings_stream(spark: SparkSession, polls_path: str, reg: Registry, out_dir: str,
                           checkpoint: str, keep_latest: bool = False, audit: bool = False,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Polls to readings, continuously.

    Readings are appended to ``out_dir/readings`` (by reading_date) and
    rejected polls to ``out_dir/rejected_polls`` (by poll date), each keyed by
    poll_id.  With ``keep_latest`` the current-state table
    ``out_dir/latest_readings`` is upserted per device as well: a reading
    replaces the stored one only if it is newer (time, then poll_id), so late
    or repeated readings never move it back.  With ``audit`` every micro-batch
    then looks its readings up in the table and records how many are stored
    once, more than once and not at all (read these by ``write_totals``).
    """
    readings_path = f"{out_dir}/readings"
    rejects_path = f"{out_dir}/rejected_polls"
    latest_path = f"{out_dir}/latest_readings"
    for path, schema, part in [(readings_path, schemas.READINGS, "reading_date"),
                               (rejects_path, schemas.REJECTED_POLLS, "poll_date")]:
        ensure_table(spark, path, schema, part)

    def process(batch: DataFrame, batch_id: int) -> None:
        with working_table(spark, readings.split_polls(payloads.poll_facts(batch), reg.expected), "split-polls") as split:
            found = readings.readings_of(split)
            append_new(spark, readings.readings_columns(found), readings_path, schemas.READINGS,
                       ["poll_id"], "reading_date")
            append_new(spark, readings.rejects_of(split), rejects_path, schemas.REJECTED_POLLS,
                       ["poll_id"], "poll_date")
            if keep_latest:
                upsert_latest(spark, readings.latest_readings(found), latest_path)
            if audit:
                dates = in_partitions("reading_date", partition_values(found, "reading_date"))
                stored = read_output(spark, readings_path, schemas.READINGS).filter(dates)
                totals = reports.audit_totals(reports.audit_writes(found, stored))
                append_batch(spark, totals.withColumn("batch", F.lit(batch_id)), f"{out_dir}/write_totals",
                             WRITE_TOTALS, checkpoint, batch_id)

    stream = stream_polls(spark, polls_path, max_files_per_trigger=max_files_per_trigger)
    return start_stream(stream, process, checkpoint, available_now, "ingest_readings")


def write_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings saved, doubled and lost in each micro-batch of an audited ``ingest_readings_stream``."""
    return batch_rows(spark, f"{out_dir}/write_totals", WRITE_TOTALS)


def upsert_latest(spark: SparkSession, latest: DataFrame, path: str) -> None:
    """Merge per-device latest readings into the current-state table (read it by ``latest_state``)."""
    replace_copy(spark, lambda stored: readings.latest_readings(latest.unionByName(stored)), path,
                 LATEST_READINGS)


def latest_state(spark: SparkSession, path: str) -> DataFrame:
    """The latest reading of every device, as the last finished micro-batch left it."""
    return current_copy(spark, path, LATEST_READINGS)


# Sightings.
def sightings_stream(spark: SparkSession, sightings_path: str, reg: Registry, out_dir: str,
                     checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Scan attempts and unassigned sightings, continuously.

    ``out_dir/scan_attempts`` gets every sighting heard inside a scan,
    ``out_dir/unassigned_sightings`` the accepted ones no expected device
    matches (the collector's 'not assigned to zone' log), both by the UTC
    date of seen_at and keyed by sighting_id.
    """
    attempts_path = f"{out_dir}/scan_attempts"
    unassigned_path = f"{out_dir}/unassigned_sightings"

    def process(batch: DataFrame, batch_id: int) -> None:
        # Copies are found by their keys when rows are appended, so that whole rows needn't be
        # shuffled before.  Each sighting is looked up in runs and registry only once.
        heard = discovery.scan_attempts(batch, reg.runs, keep=("service_uuids",)).drop("run_started_at")
        seen_date = utc_date(F.col("seen_at")).alias("seen_date")
        with working_table(spark, heard, "new-sightings") as attempts:
            append_new(spark, attempts.select("*", seen_date), attempts_path, SCAN_ATTEMPTS,
                       ["sighting_id"], "seen_date", drop_copies=True)
            unknown = discovery.unassigned_sightings(discovery.sensor_sightings(attempts), reg.expected)
            with working_table(spark, unknown, "new-sightings-unassigned") as unassigned:
                append_new(spark, unassigned.select("*", seen_date), unassigned_path, UNASSIGNED,
                           ["sighting_id"], "seen_date", drop_copies=True)

    stream = stream_sightings(spark, sightings_path, max_files_per_trigger=max_files_per_trigger)
    return start_stream(stream, process, checkpoint, available_now, "sightings")


# Fleet state: logs per run date, derived tables recomputed per touched run.
FLEET_OUTPUTS = {"distinct_sightings": DISTINCT_SIGHTINGS, "discovery_rounds": DISCOVERY_ROUNDS}


def fleet_state(spark: SparkSession, out_dir: str, output: str) -> DataFrame:
    """One output of the fleet-state stream: the newest finished rows of every run."""
    return newest_rows(spark, f"{out_dir}/{output}", FLEET_OUTPUTS[output], "run_id")


def fleet_state_stream(spark: SparkSession, sightings_path: str, polls_path: str, reg: Registry,
                       out_dir: str, checkpoint: str,
                       outputs: tuple[str, ...] = tuple(FLEET_OUTPUTS),
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-run results from both logs: distinct sightings of scan attempts, and round results.

    The state of a run (its accepted sightings and classified polls) is kept
    in two append-only logs partitioned by the run's start date.  After a
    micro-batch is logged, the requested outputs of the runs it touched are
    recomputed from the logs with the batch operators and appended as a new
    version of those runs, so events are applied in event-time order per run
    and device however late they arrive, and nothing is ever dropped or
    overwritten.  Read an output with ``fleet_state``.
    """
    accepted_path = f"{out_dir}/_log/accepted_sightings"
    polls_log_path = f"{out_dir}/_log/polls"
    run_dates = reg.run_dates()
    for name in outputs:
        ensure_table(spark, f"{out_dir}/{name}", versioned(FLEET_OUTPUTS[name]), "run_date")

    def process(batch: DataFrame, batch_id: int) -> None:
        sight = batch.filter(F.col("kind") == "s").select("s.*")
        polls = batch.filter(F.col("kind") == "p").select("p.*")
        heard = (discovery.accepted_sightings(sight, reg.runs)
                 .withColumn("run_date", utc_date(F.col("run_started_at"))))
        polled = (payloads.poll_facts(polls, decode=False)
                  .join(run_dates.select("run_id", "run_date"), "run_id", "left"))
        with (working_table(spark, heard, "accepted-sightings") as accepted,
              working_table(spark, polled, "poll-flags") as flags):
            append_new(spark, accepted, accepted_path, ACCEPTED_LOG, ["sighting_id"], "run_date",
                       sort_by=["run_id"])
            append_new(spark, flags, polls_log_path, POLL_LOG, ["poll_id"], "run_date",
                       sort_by=["run_id"])
            touched = sorted(set(partition_values(accepted, "run_date"))
                             | set(partition_values(flags, "run_date")), key=str)
            if touched:
                run_ids = accepted.select("run_id").unionByName(flags.select("run_id")).distinct()
                with working_table(spark, run_ids, "touched-runs") as touched_runs:
                    _recompute(spark, touched, touched_runs, reg, accepted_path, polls_log_path,
                               out_dir, outputs)

    sight_stream = stream_sightings(spark, sightings_path,
                                    max_files_per_trigger=max_files_per_trigger)
    poll_stream = stream_polls(spark, polls_path, max_files_per_trigger=max_files_per_trigger)
    null_s = F.lit(None).cast(schemas.SIGHTINGS)
    null_p = F.lit(None).cast(schemas.POLLS)
    events = (sight_stream.select(F.lit("s").alias("kind"), F.struct(*sight_stream.columns).alias("s"),
                                  null_p.alias("p"))
              .unionByName(poll_stream.select(F.lit("p").alias("kind"), null_s.alias("s"),
                                              F.struct(*poll_stream.columns).alias("p"))))
    return start_stream(events, process, checkpoint, available_now, "fleet_state")


def _recompute(spark: SparkSession, touched: list, touched_runs: DataFrame, reg: Registry,
               accepted_path: str, polls_log_path: str, out_dir: str,
               outputs: tuple[str, ...]) -> None:
    """Recompute the requested outputs of the runs a micro-batch touched.

    Every derived row depends on its own run only, so runs that received no
    event keep their stored rows, and only the touched runs go through the
    operators again.
    """
    # The id range of the touched runs (two numbers): a filter the semi-join
    # implies, pushed to Parquet so row groups of other runs are skipped
    # (the logs are sorted by run_id within each file).
    low, high = touched_runs.agg(F.min("run_id"), F.max("run_id")).first()
    wanted = touched_runs.withColumnRenamed("run_id", "_run")
    is_wanted = F.col("run_id").eqNullSafe(F.col("_run"))

    def events(path: str, schema: StructType) -> DataFrame:
        stored = spark.read.schema(schema).parquet(path).filter(in_partitions("run_date", touched))
        if low is not None:
            stored = stored.filter(F.col("run_id").between(low, high) | F.col("run_id").isNull())
        return stored.join(wanted, is_wanted, "left_semi")

    accepted = events(accepted_path, ACCEPTED_LOG)
    flags = events(polls_log_path, POLL_LOG)
    runs = (reg.run_dates().filter(in_partitions("run_date", touched))
            .join(touched_runs, "run_id", "left_semi").select("run_id", "run_started_at"))
    run_date = reg.run_dates().select("run_id", "run_date")

    def put(fresh: DataFrame, name: str) -> None:
        append_version(spark, fresh.join(run_date, "run_id", "left"), f"{out_dir}/{name}",
                       FLEET_OUTPUTS[name], "run_date")

    if "distinct_sightings" in outputs:
        put(discovery.distinct_sightings(accepted), "distinct_sightings")
    if "discovery_rounds" in outputs:
        matched = discovery.match_sightings(accepted.drop("run_date"), reg.expected)
        intervals = health.binding_intervals(matched, health.evictions(health.running_strikes(flags)))
        put(health.discovery_rounds(runs, reg.expected, intervals), "discovery_rounds")


# Landing of the raw logs.
def load_json_stream(spark: SparkSession, source_path: str, schema: StructType, key: str, time_col: str,
                     required: tuple[str, ...], out_dir: str, checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land a log that collectors write as JSON lines; set damaged lines aside.

    Good events go to ``out_dir/events`` by the UTC date of ``time_col`` (``event_date``), each
    ``key`` once.  Damaged lines go to ``out_dir/damaged`` with the reason; read both by
    ``loaded_json``.  A restart with the same checkpoint reads only new files.
    """
    stored_schema = StructType(list(schema.fields)).add("event_date", DateType(), True)

    def process(batch: DataFrame, batch_id: int) -> None:
        with working_table(spark, json_lines.parse_lines(batch, schema, required), "parsed-lines") as parsed:
            events = parsed.where("reason is null").select(*schema.fieldNames(), utc_date(F.col(time_col)).alias("event_date"))
            append_new(spark, events, f"{out_dir}/events", stored_schema, [key], "event_date", drop_copies=True)
            append_batch(spark, parsed.where("reason is not null"), f"{out_dir}/damaged", json_lines.DAMAGED,
                         checkpoint, batch_id)

    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start_stream(reader.text(source_path), process, checkpoint, available_now, f"load_{key}")


def load_polls_json(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str, **options) -> StreamingQuery:
    return load_json_stream(spark, source_path, schemas.POLLS, "poll_id", "started_at",
                            ("poll_id", "run_id", "started_at"), out_dir, checkpoint, **options)


def load_sightings_json(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str, **options) -> StreamingQuery:
    return load_json_stream(spark, source_path, schemas.SIGHTINGS, "sighting_id", "seen_at",
                            ("sighting_id",), out_dir, checkpoint, **options)


def loaded_json(spark: SparkSession, schema: StructType, out_dir: str) -> DataFrame:
    """Every event that ``load_json_stream`` stored and every damaged line, with ``line`` and ``reason``."""
    nothing = [F.lit(None).cast("string").alias(c) for c in json_lines.DAMAGED.fieldNames()]
    ensure_table(spark, f"{out_dir}/events", StructType(list(schema.fields)).add("event_date", DateType(), True), "event_date")
    events = spark.read.schema(schema).parquet(f"{out_dir}/events").select(*schema.fieldNames(), *nothing)
    return events.unionByName(batch_rows(spark, f"{out_dir}/damaged", json_lines.DAMAGED), allowMissingColumns=True)


def land_stream(spark: SparkSession, source_path: str, schema: StructType, key: str,
                time_col: str, out_path: str, checkpoint: str, available_now: bool = True,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land a raw log (sightings or polls) as a table with one row per id.

    Rows are stored by the UTC date of ``time_col`` (``event_date``; null
    times in the null partition) and appended only when their id is not
    stored yet, so redelivered copies are dropped however late they come.
    """
    stored_schema = StructType(list(schema.fields)).add("event_date", DateType(), True)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("event_date", utc_date(F.col(time_col)))
        append_new(spark, rows, out_path, stored_schema, [key], "event_date", drop_copies=True)

    stream = stream_table(spark, source_path, schema, max_files_per_trigger)
    return start_stream(stream, process, checkpoint, available_now, f"land_{key}")
