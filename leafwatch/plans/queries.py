"""Batch queries over a folder of collector logs.

Each function takes a session and the folder holding the tables
(``devices``, ``runs``, ``sightings``, ``polls``, ``schedules`` as Parquet)
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from leafwatch.operators import (conditions, coverage, discovery, forecasts, health, logs, payloads,
                                 readings, registry, reports, sweeps)
from leafwatch.plans.fleet import FleetLogs
from leafwatch.sources import tables

# Zones used by the registry query when none are given.
DEFAULT_ZONES = (1, 2, 3, 5)
# Instant used by the pollable-devices query when none is given.
DEFAULT_SWEEP_AT = datetime(2026, 5, 1, 12, 0, tzinfo=timezone.utc)


# Sources.
def scan_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry as a typed table, registry order explicit in registry_pos."""
    return FleetLogs(spark, data_dir).devices


def scan_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watering schedules with a flag for impossible times of day."""
    return tables.scan_schedules(spark, f"{data_dir.rstrip('/')}/schedules.parquet")


def scan_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advertisement log, one row per sighting_id."""
    return tables.scan_sightings(spark, f"{data_dir.rstrip('/')}/sightings.parquet")


def scan_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw poll payloads, one row per poll_id."""
    return tables.scan_polls(spark, f"{data_dir.rstrip('/')}/polls.parquet")


# Registry.
def active_in_zones(spark: SparkSession, data_dir: str,
                    zones: tuple[int, ...] = DEFAULT_ZONES) -> DataFrame:
    """Active registry rows of the given zones."""
    return registry.active_in_zones(FleetLogs(spark, data_dir).devices, zones)


def zone_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, zone) for every zone a run's list selects."""
    return FleetLogs(spark, data_dir).zone_rows


def expected_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows each run selects, first registry row per address."""
    return FleetLogs(spark, data_dir).expected


def device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices selected per run; runs selecting none are flagged."""
    fleet = FleetLogs(spark, data_dir)
    return registry.device_counts(fleet.runs, fleet.expected)


def duplicate_registry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses registered more than once."""
    return registry.duplicate_registry_ids(FleetLogs(spark, data_dir).devices)


def uncovered_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones with active sensors that no run selects."""
    fleet = FleetLogs(spark, data_dir)
    return registry.uncovered_zones(fleet.devices, fleet.zone_rows)


def registry_address_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows whose address can never match a sighting."""
    return registry.registry_address_check(FleetLogs(spark, data_dir).devices)


# Discovery.
def sensor_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings advertising the sensor service, one per sighting_id."""
    fleet = FleetLogs(spark, data_dir)
    return discovery.sensor_sightings(fleet.raw_sightings).distinct()


def scan_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings heard inside a scan attempt, with round, attempt and offset."""
    fleet = FleetLogs(spark, data_dir)
    narrow = fleet.raw_sightings.select(*discovery.SIGHTING_COLUMNS).distinct()
    return discovery.scan_attempts(narrow, fleet.runs).drop("run_started_at")


def distinct_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sighting per run, round, attempt and address."""
    return discovery.distinct_sightings(FleetLogs(spark, data_dir).accepted)


def match_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sightings paired with the registry row their run expects."""
    return FleetLogs(spark, data_dir).matched.drop("offset_ms", "run_started_at")


def unassigned_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sightings of addresses their run does not expect."""
    return FleetLogs(spark, data_dir).unassigned


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sighting that binds each expected device per run."""
    return FleetLogs(spark, data_dir).first.drop("offset_ms", "run_started_at")


def missing_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected devices that no scan bound."""
    return FleetLogs(spark, data_dir).missing


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'Not able to find' line per run with missing devices."""
    return discovery.missing_report(FleetLogs(spark, data_dir).missing)


def discovery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found versus expected per run."""
    fleet = FleetLogs(spark, data_dir)
    return discovery.discovery_coverage(fleet.expected, fleet.first)


def unassigned_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each unassigned sighting matched no expected device."""
    fleet = FleetLogs(spark, data_dir)
    return discovery.unassigned_reasons(fleet.unassigned, fleet.devices,
                                        fleet.zone_rows).drop("seen_at")


def unregistered_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor addresses heard in scans that no registry row names."""
    fleet = FleetLogs(spark, data_dir)
    reasons = discovery.unassigned_reasons(fleet.unassigned, fleet.devices, fleet.zone_rows)
    return discovery.unregistered_sensors(reasons)


def time_to_bind(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its round began each expected device was bound."""
    return discovery.time_to_bind(FleetLogs(spark, data_dir).first)


def discovery_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result of each discovery round per run."""
    return FleetLogs(spark, data_dir).rounds


def discovery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: expected, found, missing, unassigned, round results, missing line."""
    fleet = FleetLogs(spark, data_dir)
    return reports.discovery_outcomes(fleet.runs, fleet.expected, fleet.heard, fleet.rounds,
                                      discovery.missing_report(fleet.missing))


# Polls.
def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """First firmware, mode and data values per poll."""
    return payloads.extract_payloads(FleetLogs(spark, data_dir).raw_polls)


def realtime_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls whose mode read back exactly a0 1f."""
    fleet = FleetLogs(spark, data_dir)
    return payloads.realtime_polls(payloads.with_payloads(fleet.raw_polls)).distinct()


def decode_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery level per poll."""
    return payloads.decode_battery(payloads.with_payloads(FleetLogs(spark, data_dir).raw_polls))


def decode_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature (unsigned), lux, moisture and fertility per poll."""
    return payloads.decode_measurements(
        payloads.with_payloads(FleetLogs(spark, data_dir).raw_polls))


def decode_measurements_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """As decode_measurements with the temperature read as signed."""
    return payloads.decode_measurements(
        payloads.with_payloads(FleetLogs(spark, data_dir).raw_polls), signed_temperature=True)


def classify_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per poll."""
    return payloads.classify_polls(FleetLogs(spark, data_dir).flags)


def flag_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deadline and strike flags per poll."""
    return payloads.flag_timeouts(FleetLogs(spark, data_dir).flags)


def poll_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls per day and outcome."""
    return reports.poll_outcome_counts(FleetLogs(spark, data_dir).flags)


def poll_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily poll-duration percentiles."""
    fleet = FleetLogs(spark, data_dir)
    narrow = fleet.raw_polls.select("poll_id", "started_at", "duration_ms").distinct()
    return reports.poll_duration_quantiles(narrow)


def poll_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the previous poll of the same device in a run."""
    fleet = FleetLogs(spark, data_dir)
    narrow = fleet.raw_polls.select("poll_id", "run_id", "device", "started_at").distinct()
    return health.poll_intervals(narrow)


def poll_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per run and 20-minute cycle."""
    fleet = FleetLogs(spark, data_dir)
    return health.poll_cycles(fleet.flags, fleet.runs)


# Readings.
def enrich_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls of expected devices with their registry fields."""
    fleet = FleetLogs(spark, data_dir)
    narrow = fleet.raw_polls.select("poll_id", "run_id", "device").distinct()
    return readings.enrich_polls(narrow, fleet.expected).select(
        "poll_id", "run_id", "device", *readings.ENRICH_COLUMNS)


def shape_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-field reading of every enriched poll, with its outcome."""
    fleet = FleetLogs(spark, data_dir)
    return readings.shape_readings(readings.enrich_polls(fleet.facts, fleet.expected))


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of every good poll of an expected device."""
    return readings.readings_columns(FleetLogs(spark, data_dir).readings)


def rejected_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that give no reading, with the reason."""
    return FleetLogs(spark, data_dir).rejects.drop("poll_date")


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings saved although their poll passed the deadline."""
    return readings.late_readings(FleetLogs(spark, data_dir).readings)


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent reading per sensor."""
    return readings.latest_readings(FleetLogs(spark, data_dir).readings)


def reading_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as the JSON document the collector stores."""
    return readings.reading_documents(FleetLogs(spark, data_dir).readings)


def daily_reading_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per device per day."""
    return readings.daily_reading_volume(FleetLogs(spark, data_dir).readings)


# Health.
def running_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative strikes per device within a run."""
    return FleetLogs(spark, data_dir).strikes.drop("strike_at")


def evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices unbound at their second strike."""
    return FleetLogs(spark, data_dir).evictions


def binding_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods during which each expected device is bound."""
    return FleetLogs(spark, data_dir).intervals.select(
        "run_id", "device", "bound_at", "unbound_at", "sighting_id")


def pollable_devices(spark: SparkSession, data_dir: str,
                     at: datetime = DEFAULT_SWEEP_AT) -> DataFrame:
    """Devices bound when a sweep starts at ``at``."""
    return health.pollable_devices(FleetLogs(spark, data_dir).intervals, at)


def device_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bound, strike and evicted change per run and device."""
    fleet = FleetLogs(spark, data_dir)
    return health.device_state_changes(fleet.intervals, fleet.strikes, fleet.evictions)


def timeout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert line of every strike."""
    fleet = FleetLogs(spark, data_dir)
    return health.timeout_alerts(fleet.strikes, fleet.expected)


def sweep_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices due in every 20-minute sweep."""
    fleet = FleetLogs(spark, data_dir)
    return health.sweep_rosters(fleet.runs, fleet.raw_polls, fleet.intervals).drop("sweep")


def unpolled_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices due in a sweep with no poll in its 20 minutes."""
    fleet = FleetLogs(spark, data_dir)
    rosters = health.sweep_rosters(fleet.runs, fleet.raw_polls, fleet.intervals)
    return health.unpolled_devices(rosters, fleet.raw_polls, fleet.runs)


def round_sweep_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices due in the sweep that follows each discovery round."""
    return FleetLogs(spark, data_dir).round_sweeps


def sweep_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long every sweep took, whom it missed and whether it ran into the next."""
    fleet = FleetLogs(spark, data_dir)
    polls = fleet.raw_polls.select("poll_id", "run_id", "device", "started_at", "duration_ms").distinct()
    return sweeps.sweep_durations(fleet.all_sweeps, sweeps.sweep_polls(fleet.all_sweeps, polls, fleet.runs))


def poll_gaps_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether polls past their deadline kept a sweep from a device that was due."""
    fleet = FleetLogs(spark, data_dir)
    unpolled = health.unpolled_devices(fleet.timed_sweeps, fleet.raw_polls, fleet.runs)
    polls = sweeps.sweep_polls(fleet.all_sweeps, fleet.flags, fleet.runs)
    return sweeps.poll_gaps_by_cause(unpolled, polls, fleet.expected)


def sweep_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every sweep polled its devices in registry order."""
    fleet = FleetLogs(spark, data_dir)
    polls = fleet.raw_polls.select("poll_id", "run_id", "device", "started_at", "duration_ms").distinct()
    in_sweep = sweeps.sweep_polls(fleet.all_sweeps, polls, fleet.runs)
    return sweeps.sweep_order_check(sweeps.sweep_durations(fleet.all_sweeps, in_sweep), in_sweep, fleet.expected)


# Coverage.
def reading_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings due per sensor and day, and at which stage the missing ones were lost."""
    fleet = FleetLogs(spark, data_dir)
    return coverage.reading_losses(fleet.runs, fleet.expected, fleet.raw_polls, fleet.readings, fleet.timed_sweeps,
                                   fleet.intervals)


def contested_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """When several runs held the same sensor at once."""
    fleet = FleetLogs(spark, data_dir)
    return coverage.contested_sensors(fleet.intervals, fleet.raw_polls)


def plan_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector host that should be given each zone."""
    return coverage.plan_zones(FleetLogs(spark, data_dir).devices, signal_by_collector(spark, data_dir))


# Growing conditions and reception.
def daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and mean of temperature, light, moisture and fertility per sensor and day."""
    fleet = FleetLogs(spark, data_dir)
    fleet.facts = payloads.poll_facts(fleet.raw_polls, signed_temperature=True)
    return conditions.daily_conditions(readings.readings_columns(fleet.readings))


def threshold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sensor's plant lacked water or fertiliser."""
    return conditions.threshold_spells(readings.readings_columns(FleetLogs(spark, data_dir).readings))


def forecast_moisture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's soil moisture a day after its last reading, and which plants will be dry."""
    return forecasts.forecast_moisture(FleetLogs(spark, data_dir).readings)


def signal_by_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each collector host hears each registered sensor."""
    fleet = FleetLogs(spark, data_dir)
    return conditions.signal_by_collector(discovery.sensor_sightings(fleet.raw_sightings), fleet.runs,
                                          fleet.devices)


# Reports.
def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health line per collector run."""
    fleet = FleetLogs(spark, data_dir)
    return reports.run_summary(fleet.runs, fleet.expected, fleet.heard, fleet.facts,
                               fleet.readings, fleet.evictions)


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor across runs: expected, found, polled, read, struck, evicted."""
    fleet = FleetLogs(spark, data_dir)
    return reports.device_reliability(fleet.expected, fleet.first, fleet.facts, fleet.readings,
                                      fleet.evictions)


def device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last heard, bound and read time per registered address."""
    fleet = FleetLogs(spark, data_dir)
    heard = discovery.sensor_sightings(fleet.raw_sightings)
    return reports.device_last_seen(fleet.devices, heard, fleet.first, fleet.readings,
                                    fleet.expected)


def distinct_peripherals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings and approximate distinct addresses per day."""
    fleet = FleetLogs(spark, data_dir)
    narrow = fleet.raw_sightings.select("sighting_id", "seen_at", "peripheral_id").distinct()
    return reports.distinct_peripherals_daily(narrow)


def attempt_missing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'Not able to find' line at the end of every scan attempt that ran to its end."""
    fleet = FleetLogs(spark, data_dir)
    return discovery.attempt_missing_log(fleet.runs, fleet.expected, fleet.intervals, fleet.rounds)


def poll_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error line of every failed poll, with the step that failed."""
    return payloads.poll_errors(FleetLogs(spark, data_dir).raw_polls)


def collector_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line the fleet's collectors log, with time, level and kind."""
    fleet = FleetLogs(spark, data_dir)
    return logs.collector_log(
        fleet.runs, registry.device_counts(fleet.runs, fleet.expected), fleet.unassigned,
        fleet.intervals, fleet.rounds,
        discovery.attempt_missing_log(fleet.runs, fleet.expected, fleet.intervals, fleet.rounds),
        payloads.poll_errors(fleet.raw_polls), fleet.expected,
        health.timeout_alerts(fleet.strikes, fleet.expected),
        fleet.readings)
