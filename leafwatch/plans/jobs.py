"""End-to-end batch jobs that write tables.

Each job reads the logs with declared schemas, takes one snapshot of the
registry selection for the whole job, and writes its outputs below folders
given by the caller.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafwatch import schemas
from leafwatch.operators import coverage, discovery, health, readings, registry, reports
from leafwatch.plans import queries
from leafwatch.plans.fleet import FleetLogs
from leafwatch.session import new_job_dir, snapshot_table, working_table
from leafwatch.sources import compaction, ingested, sinks, tables
from leafwatch.streaming.io import append_new

log = logging.getLogger(__name__)


def ingest_readings_job(spark: SparkSession, data_dir: str, readings_path: str,
                        quarantine_path: str) -> dict[str, int]:
    """Validate, decode and enrich every poll; append readings, quarantine the rest.

    Readings go to a table partitioned by reading_date, rejected polls with
    their reason to a quarantine table partitioned by poll date.  Readings
    plus rejects equal the distinct polls.
    """
    fleet = FleetLogs(spark, data_dir)
    fleet.freeze_registry()
    with working_table(spark, readings.split_polls(fleet.facts, fleet.expected), "split-polls") as split:
        written = sinks.append_readings(readings.readings_of(split), readings_path)
        rejected = sinks.write_quarantine(readings.rejects_of(split), quarantine_path, "poll_date")
    log.info("appended %d readings, quarantined %d polls", written, rejected)
    return {"readings": written, "rejected": rejected}


def ingest_new_polls_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Ingest the poll files that have come since the last call with the same ``out_dir``.

    ``out_dir`` holds ``readings`` and ``rejected_polls``, as ``ingest_readings_job`` writes them,
    and ``ingested_files``, the record of the files done.  A file is recorded after its rows are
    stored, and a poll that is stored already is not stored again.  So a run that broke off is
    simply repeated, and polls delivered once more in a later file count once.
    """
    fleet = FleetLogs(spark, data_dir)
    record = f"{out_dir}/ingested_files"
    fresh = ingested.new_files(spark, fleet.path("polls"), record)
    if not fresh:
        log.info("no new poll files in %s", data_dir)
        return {"files": 0, "readings": 0, "rejected": 0}
    fleet.raw_polls = ingested.read_files(spark, fresh, schemas.POLLS)
    fleet.freeze_registry()
    with working_table(spark, readings.split_polls(fleet.facts, fleet.expected), "split-polls") as split:
        written = append_new(spark, readings.readings_of(split), f"{out_dir}/readings", schemas.READINGS,
                             ["poll_id"], "reading_date")
        rejected = append_new(spark, readings.rejects_of(split), f"{out_dir}/rejected_polls",
                              schemas.REJECTED_POLLS, ["poll_id"], "poll_date")
    ingested.record_files(spark, fresh, record)
    log.info("%d new files: appended %d readings, quarantined %d polls", len(fresh), written, rejected)
    return {"files": len(fresh), "readings": written, "rejected": rejected}


def backfill_readings_job(spark: SparkSession, data_dir: str, readings_path: str,
                          from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Recompute readings for a date range and replace just those partitions.

    A reading's date is that of read_at, so a plain range on it reaches the scan of the polls.
    """
    fleet = FleetLogs(spark, data_dir)
    start, end = (dt.datetime.combine(day, dt.time(), dt.timezone.utc)
                  for day in (from_date, to_date + dt.timedelta(days=1)))
    fleet.raw_polls = fleet.raw_polls.filter((F.col("read_at") >= F.lit(start))
                                             & (F.col("read_at") < F.lit(end)))
    computed = readings.readings_columns(fleet.readings)
    return sinks.backfill_readings(spark, computed, readings_path, from_date, to_date)


def compact_readings_job(spark: SparkSession, readings_path: str,
                         target_bytes: int = compaction.DEFAULT_TARGET) -> DataFrame:
    """Merge the small files that appends have left in a readings table; return the table."""
    replaced = compaction.compact(spark, readings_path, schemas.READINGS, "reading_date", target_bytes)
    log.info("replaced %d small files in %s", replaced, readings_path)
    return sinks.read_output(spark, readings_path, schemas.READINGS)


def schedules_job(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    """Load the schedules and quarantine rows with an impossible time of day."""
    loaded = tables.scan_schedules(spark, f"{data_dir.rstrip('/')}/schedules.parquet")
    sinks.write_quarantine(loaded.filter("NOT valid"), quarantine_path)
    return loaded


def registry_check_job(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    """Quarantine registry rows whose address can never match a sighting."""
    flagged = registry.registry_address_check(FleetLogs(spark, data_dir).devices)
    sinks.write_quarantine(flagged, quarantine_path)
    return flagged


def discovery_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The whole discovery job: per-run outcomes plus its logs and reports.

    Writes the runs that select no device (with the collector's error line),
    the unassigned-sighting log, the missing-device report and the round
    results below ``out_dir``, and returns the per-run outcome table.
    """
    fleet = FleetLogs(spark, data_dir)
    fleet.freeze_registry()
    fleet.freeze_sightings()
    counts = registry.device_counts(fleet.runs, fleet.expected)
    registry.no_device_messages(counts, fleet.runs).write.mode("append").parquet(
        f"{out_dir}/no_device_runs")
    fleet.unassigned.write.mode("append").parquet(f"{out_dir}/unassigned_sightings")
    report = snapshot_table(spark, discovery.missing_report(fleet.missing), "missing-report")
    report.write.mode("append").parquet(f"{out_dir}/missing_report")
    rounds = snapshot_table(spark, fleet.rounds, "discovery-rounds")
    rounds.write.mode("append").parquet(f"{out_dir}/discovery_rounds")
    return reports.discovery_outcomes(fleet.runs, fleet.expected, fleet.heard, rounds, report)


def audit_job(stored: DataFrame, computed: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Audit a stored readings table against computed readings; log the totals."""
    audit = reports.audit_writes(computed, stored)
    totals = reports.audit_totals(audit).first().asDict()
    log.info("saved once %(saved)d, doubled %(doubled)d, lost %(lost)d", totals)
    return audit, totals


# The jobs as queries: each writes its tables to a fresh folder below the shared one and returns
# its main result.
def ingested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table after one ingest; rejected polls go to a quarantine table beside it."""
    folder = new_job_dir(spark, "ingest")
    ingest_readings_job(spark, data_dir, f"{folder}/readings", f"{folder}/rejected_polls")
    return sinks.read_output(spark, f"{folder}/readings", schemas.READINGS)


def reported_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per run, with the unassigned log, missing report and round results written."""
    return discovery_job(spark, data_dir, new_job_dir(spark, "discovery"))


def reported_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per run, with the error line of every run that selects none written."""
    fleet = FleetLogs(spark, data_dir)
    counts = snapshot_table(spark, registry.device_counts(fleet.runs, fleet.expected), "device-counts")
    registry.no_device_messages(counts, fleet.runs).write.parquet(new_job_dir(spark, "no-device-runs"))
    return counts


def checked_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedules, with impossible ones also written to a quarantine table."""
    return schedules_job(spark, data_dir, new_job_dir(spark, "rejected-schedules"))


def checked_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry rows that can't match a sighting, also written to a quarantine table."""
    return registry_check_job(spark, data_dir, new_job_dir(spark, "rejected-devices"))


def stored_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log of all devices, written as a table and read back."""
    fleet = FleetLogs(spark, data_dir)
    return snapshot_table(spark, health.device_state_changes(fleet.intervals, fleet.strikes, fleet.evictions),
                          "device-state-changes")


def planned_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host for each zone, with the zone list that each host should be started with written."""
    plan = snapshot_table(spark, queries.plan_zones(spark, data_dir), "zone-plan")
    coverage.zone_lists(plan).write.parquet(new_job_dir(spark, "zone-lists"))
    return plan
