"""Streaming jobs whose state is small and merges: no micro-batch reads what earlier ones stored.

``device_state_stream`` keeps, for every device of a run, the few events that its state depends on
(strikes, and sightings within scans), in Spark's state store.  ``poll_cycles_stream`` keeps only
the ids of polls already counted, and appends partial counts that are added up on reading.
Late events, redelivered copies and restarts all lead to the batch answer.

Streams with state run without adaptive execution.  What a micro-batch gets from the state is
therefore put in a working table first, so that the steps after it are sized by their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafwatch.functions.timecols import utc_date
from leafwatch.operators import discovery, health, payloads
from leafwatch.session import working_table
from leafwatch.streaming.io import append_batch, append_version, batch_rows, newest_rows, stream_polls, stream_sightings
from leafwatch.streaming.jobs import POLL_CYCLES, STATE_CHANGES, Registry, start_stream

DEVICE = ["run_id", "device"]


def device_events(sightings: DataFrame, polls: DataFrame, reg: Registry) -> DataFrame:
    """The events that change a device's state: ``kind`` (sighting or strike), ``at`` and ``id``."""
    narrow = discovery.sensor_sightings(sightings).select(*discovery.SIGHTING_COLUMNS)
    matched = discovery.match_sightings(discovery.scan_attempts(narrow, reg.runs), reg.expected)
    heard = matched.select(*DEVICE, F.lit("sighting").alias("kind"), F.col("seen_at").alias("at"),
                           F.col("sighting_id").alias("id"))
    struck = payloads.struck_polls(polls).select(*DEVICE, F.lit("strike").alias("kind"), F.col("strike_at").alias("at"),
                                                 F.col("poll_id").alias("id"))
    return heard.unionByName(struck)


def changes_of(events: DataFrame) -> DataFrame:
    """All state changes of the devices in ``events`` (``device_events`` without copies)."""
    order = Window.partitionBy(*DEVICE).orderBy("at", "id")
    strikes = (events.where("kind = 'strike'")
               .select(*DEVICE, F.col("id").alias("poll_id"), F.col("at").alias("strike_at"), F.lit(True).alias("strike"),
                       F.row_number().over(order).cast("bigint").alias("strikes")))
    evicted = health.evictions(strikes)
    unknown = [F.lit(None).cast(kind).alias(name) for name, kind in
               [("round", "int"), ("attempt", "int"), ("run_started_at", "timestamp")]]
    matched = events.where("kind = 'sighting'").select(*DEVICE, F.col("at").alias("seen_at"),
                                                       F.col("id").alias("sighting_id"), *unknown)
    return health.device_state_changes(health.binding_intervals(matched, evicted), strikes, evicted)


def device_state_stream(spark: SparkSession, sightings_path: str, polls_path: str, reg: Registry, out_dir: str,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Bound, strike and evicted changes per run and device, as both logs arrive.

    The state of a device is the set of its events; a micro-batch loads and updates that of the
    devices it hears of, and appends the changes of those whose changes are other than before.
    A late event may alter changes already written, so a device's rows are written together, as
    a new version.  Read them by ``device_states``.
    """
    events = device_events(stream_sightings(spark, sightings_path, max_files_per_trigger=max_files_per_trigger),
                           stream_polls(spark, polls_path, max_files_per_trigger=max_files_per_trigger), reg)
    known = (events.withColumn("arrived", F.current_timestamp()).groupBy(*DEVICE)
             .agg(F.collect_set(F.struct("kind", "at", "id", "arrived")).alias("events"), F.max("arrived").alias("now")))

    def process(batch: DataFrame, batch_id: int) -> None:
        # A redelivered event counts as arrived when it first came.
        heard = (batch.select(*DEVICE, "now", F.explode("events").alias("e"))
                 .select(*DEVICE, "now", "e.kind", "e.at", "e.id", "e.arrived"))
        with working_table(spark, heard, "device-events") as rows:
            found = rows.groupBy(*DEVICE, "now", "kind", "at", "id").agg(F.min("arrived").alias("arrived"))
            changes = changes_of(found).withColumn(
                "kind", F.when(F.col("event") == "bound", "sighting").otherwise("strike"))
            new = found.where("arrived = now").select("kind", F.col("id").alias("source_id"))
            altered = (changes.join(new, ["kind", "source_id"], "left_semi")
                       .select(F.col("run_id").alias("_run"), F.col("device").alias("_device")).distinct())
            same = F.col("run_id").eqNullSafe(F.col("_run")) & F.col("device").eqNullSafe(F.col("_device"))
            rows = (changes.join(altered, same, "left_semi")
                    .join(reg.run_dates().select("run_id", "run_date"), "run_id", "left"))
            append_version(spark, rows, f"{out_dir}/device_states", STATE_CHANGES, "run_date")

    return start_stream(known, process, checkpoint, available_now, "device_states", output_mode="update")


def device_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """The state changes of every device, as the last finished micro-batch left them."""
    return newest_rows(spark, f"{out_dir}/device_states", STATE_CHANGES, *DEVICE)


def poll_cycles_stream(spark: SparkSession, polls_path: str, reg: Registry, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Outcome counts per run and 20-minute cycle, as polls arrive; read them by ``cycle_counts``.

    Each micro-batch appends the counts of its own polls.  Ids of counted polls stay in Spark's
    state store, so a poll counts once however late it is delivered again.
    """
    polls = stream_polls(spark, polls_path, max_files_per_trigger=max_files_per_trigger)
    flags = payloads.poll_columns(polls, decode=False).dropDuplicates(["poll_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        with working_table(spark, batch, "new-polls") as fresh:
            counts = health.poll_cycles(fresh, reg.runs)
            dated = counts.join(reg.run_dates().select("run_id", "run_date"), "run_id", "left")
            append_batch(spark, dated, f"{out_dir}/poll_cycles", POLL_CYCLES, checkpoint, batch_id, "run_date")

    return start_stream(flags, process, checkpoint, available_now, "poll_cycles")


def cycle_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts of all finished micro-batches, added up."""
    keys = ["run_id", "cycle", "cycle_start"]
    counts = [c for c in POLL_CYCLES.fieldNames() if c not in (*keys, "run_date")]
    return (batch_rows(spark, f"{out_dir}/poll_cycles", POLL_CYCLES, "run_date").groupBy(*keys)
            .agg(*[F.sum(c).alias(c) for c in counts], F.first("run_date").alias("run_date")))
