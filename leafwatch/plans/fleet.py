"""The collector logs of a fleet, and the derived tables most jobs share.

Each derived table is built once per ``FleetLogs`` and reused, so a report
that needs, say, expected devices twice refers to one plan and Spark can
reuse its shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leafwatch.operators import discovery, health, payloads, readings, registry, sweeps
from leafwatch.session import snapshot_table
from leafwatch.sources import tables


class FleetLogs:
    """Tables read from ``data_dir`` (``<name>.parquet`` per table) and derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    # Source tables, read once per job with declared schemas.
    @cached_property
    def devices(self) -> DataFrame:
        return tables.scan_devices(self.spark, self.path("devices"))

    @cached_property
    def runs(self) -> DataFrame:
        return tables.scan_runs(self.spark, self.path("runs"))

    @cached_property
    def raw_sightings(self) -> DataFrame:
        return tables.read_sightings(self.spark, self.path("sightings"))

    @cached_property
    def raw_polls(self) -> DataFrame:
        return tables.read_polls(self.spark, self.path("polls"))

    # Registry selection.
    @cached_property
    def zone_rows(self) -> DataFrame:
        return registry.zone_assignments(self.runs)

    @cached_property
    def expected(self) -> DataFrame:
        return registry.expected_devices(registry.zone_tokens(self.runs), self.devices)

    def freeze_registry(self) -> None:
        """Take one snapshot of the registry selection for the rest of the job.

        The expected-device table is written once below the shared folder
        (``spark.checkpoint.dir``) and read back: every later step sees the
        same rows even if the registry files change meanwhile, and a lost
        executor does not recompute the selection.
        """
        self.__dict__["expected"] = snapshot_table(self.spark, self.expected, "registry-snapshot")

    # Discovery.
    def freeze_sightings(self) -> None:
        """Store the accepted sightings once, for a job that needs them for several outputs."""
        self.__dict__["accepted"] = snapshot_table(self.spark, self.accepted, "accepted-sightings")

    @cached_property
    def accepted(self) -> DataFrame:
        return discovery.accepted_sightings(self.raw_sightings, self.runs)

    @cached_property
    def matched(self) -> DataFrame:
        return discovery.match_sightings(self.accepted, self.expected)

    @cached_property
    def unassigned(self) -> DataFrame:
        return discovery.unassigned_sightings(self.accepted, self.expected)

    @cached_property
    def heard(self) -> DataFrame:
        return discovery.heard_addresses(self.accepted, self.expected)

    @cached_property
    def first(self) -> DataFrame:
        return discovery.first_sightings(self.matched)

    @cached_property
    def missing(self) -> DataFrame:
        return discovery.missing_devices(self.expected, self.first)

    # Polls.
    @cached_property
    def facts(self) -> DataFrame:
        return payloads.poll_facts(self.raw_polls)

    @cached_property
    def flags(self) -> DataFrame:
        """Classified, deadline-flagged polls without the decoded values."""
        return payloads.poll_facts(self.raw_polls, decode=False)

    @cached_property
    def split(self) -> DataFrame:
        return readings.split_polls(self.facts, self.expected)

    @cached_property
    def readings(self) -> DataFrame:
        return readings.readings_of(self.split)

    @cached_property
    def rejects(self) -> DataFrame:
        return readings.rejects_of(self.split)

    # Health.
    @cached_property
    def strikes(self) -> DataFrame:
        return health.running_strikes(self.flags)

    @cached_property
    def evictions(self) -> DataFrame:
        return health.evictions_of(payloads.strike_polls(self.raw_polls))

    @cached_property
    def intervals(self) -> DataFrame:
        return health.binding_intervals(self.matched, self.evictions)

    @cached_property
    def rounds(self) -> DataFrame:
        return health.discovery_rounds(self.runs, self.expected, self.intervals)

    # Sweeps.
    @cached_property
    def timed_sweeps(self) -> DataFrame:
        return health.sweep_rosters(self.runs, self.raw_polls, self.intervals)

    @cached_property
    def round_sweeps(self) -> DataFrame:
        return sweeps.round_sweep_rosters(self.rounds, self.raw_polls, self.intervals)

    @cached_property
    def all_sweeps(self) -> DataFrame:
        return sweeps.all_rosters(self.timed_sweeps, self.round_sweeps)
