"""Edge cases of the collector's rules, on made-up rows."""

import datetime as dt

from leafwatch.plans import queries as q
from tests.fixtures import at, device, poll, run, sighting, write_logs

A, B, C = "0a:00:00:00:00:0a", "0b:00:00:00:00:0b", "0c:00:00:00:00:0c"


def srt(items):
    return sorted(items, key=repr)


def _utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value


def rows(df, *cols):
    return sorted((tuple(_utc(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def test_zone_tokens(spark, scratch):
    folder = write_logs(spark, scratch, runs=[
        run(1, "1, 2,,x,2"), run(2, "+7"), run(3, "7.0"), run(4, "0x1f"), run(5, ""),
        run(6, None), run(7, "4,"), run(8, " 9 ,\t15"), run(9, "2147483648"), run(9, "2147483648")])
    got = rows(q.zone_assignments(spark, folder), "run_id", "zone")
    assert got == srt([(1, 0), (1, 1), (1, 2), (2, 7), (3, 7), (5, 0), (7, 0), (7, 4), (8, 9), (8, 15)])


def test_expected_picks_first_registry_row_and_active_only(spark, scratch):
    folder = write_logs(spark, scratch, devices=[
        device(A, zone=1, pos=5, location="late"), device(A, zone=1, pos=2, location="early"),
        device(B, zone=1, pos=3, active=False), device(C, zone=1, pos=4, active=None),
        device(None, zone=1, pos=6), device(None, zone=1, pos=7)],
        runs=[run(1, "1")])
    got = rows(q.expected_devices(spark, folder), "run_id", "device", "registry_pos", "location")
    assert got == sorted([(1, A, 2, "early"), (1, None, 6, "bench")], key=repr)


def test_scan_attempt_boundaries(spark, scratch):
    secs = [0, 59, 60, 90, 239, 240, -1, 1800, 2039.999, 2040]
    folder = write_logs(spark, scratch, runs=[run(1)],
                        sightings=[sighting(i, 1, s, A) for i, s in enumerate(secs)])
    got = rows(q.scan_attempts(spark, folder), "sighting_id", "round", "attempt", "offset_ms")
    assert got == sorted([(0, 1, 1, 0), (1, 1, 1, 59000), (3, 1, 2, 90000), (4, 1, 3, 239000),
                   (7, 2, 1, 0), (8, 2, 3, 239999)], key=repr)


def test_classification_order_and_deadline(spark, scratch):
    polls = [
        poll(1, 1, A, 0, mode=bytes.fromhex("c01f")),                      # mode_mismatch, strike
        poll(2, 1, A, 10, mode=bytes.fromhex("a01f00")),                   # mode_mismatch
        poll(3, 1, A, 20, firmware=b"", mode=bytes.fromhex("c01f")),       # short_payload first
        poll(4, 1, A, 30, duration_ms=59_999),                             # ok, not timed out
        poll(5, 1, A, 40, duration_ms=60_000),                             # ok and timed out
        poll(6, 1, A, 50, duration_ms=None),                               # hung
        poll(7, 1, A, 60, error_stage="disconnect"),                       # disconnect_error
        poll(8, 1, A, 70, error_stage="connect", firmware=None, mode=None, data=None,
             read_after_s=None),
        poll(9, 1, A, 80, data=bytes.fromhex("EA0000D20400002A5E")),       # short data
        poll(10, 1, A, 90, mode=None),                                     # missing mode
        poll(11, 1, A, 100, error_stage="weird"),                          # unknown stage: ok
    ]
    folder = write_logs(spark, scratch, devices=[device(A)], runs=[run(1)], polls=polls)
    got = rows(q.flag_timeouts(spark, folder), "poll_id", "outcome", "timed_out", "strike")
    assert got == srt([(1, "mode_mismatch", False, True), (2, "mode_mismatch", False, True),
                   (3, "short_payload", False, False), (4, "ok", False, False),
                   (5, "ok", True, True), (6, "hung", True, True),
                   (7, "disconnect_error", False, False), (8, "connect_error", False, False),
                   (9, "short_payload", False, False), (10, "missing_characteristic", False, False),
                   (11, "ok", False, False)])
    readings = rows(q.ingest_readings(spark, folder), "poll_id")
    assert readings == srt([(4,), (5,), (11,)])
    late = rows(q.late_readings(spark, folder), "poll_id", "duration_ms")
    assert late == srt([(5, 60_000)])


def test_two_data_entries_decode_the_first(spark, scratch):
    p = list(poll(1, 1, A, 0))
    p[7] = p[7] + [("00001a0100001000800000805f9b34fb", bytes.fromhex("FFFF" + "00" * 8))]
    folder = write_logs(spark, scratch, devices=[device(A)], runs=[run(1)], polls=[tuple(p)])
    assert rows(q.decode_measurements(spark, folder), "temperature") == [(23.4,)]


def test_registry_defaults_in_readings(spark, scratch):
    folder = write_logs(spark, scratch,
                        devices=[device(A, location=None, plant=None, tm=None, tf=None)],
                        runs=[run(1)], polls=[poll(1, 1, A, 0)])
    got = rows(q.ingest_readings(spark, folder), "location", "plant", "thresholdMoisture",
               "thresholdFertilizer", "zone")
    assert got == srt([("", "", 0, 0, 1)])


def test_eviction_rebinding_and_third_strike(spark, scratch):
    # timeout, success, timeout (evicted), sighting (bound again), timeout (third strike)
    polls = [poll(1, 1, A, 300, duration_ms=70_000), poll(2, 1, A, 1500),
             poll(3, 1, A, 2700, duration_ms=None), poll(4, 1, A, 3900, duration_ms=65_000)]
    sights = [sighting(10, 1, 5, A), sighting(11, 1, 1810, A), sighting(12, 1, 1900, A)]
    folder = write_logs(spark, scratch, devices=[device(A)], runs=[run(1)], sightings=sights,
                        polls=polls)
    assert rows(q.evictions(spark, folder), "poll_id") == [(3,)]
    periods = rows(q.binding_intervals(spark, folder), "bound_at", "unbound_at", "sighting_id")
    assert periods == srt([(at(5), at(2760), 10)])
    # the rescan at 1800 s comes before the eviction, so it does not rebind
    late_sight = [sighting(10, 1, 5, A), sighting(13, 1, 1800 + 1000, A)]
    folder2 = write_logs(spark, scratch + "/b", devices=[device(A)], runs=[run(1)],
                         sightings=late_sight, polls=polls)
    assert rows(q.binding_intervals(spark, folder2), "sighting_id") == [(10,)]


def test_rebinding_after_eviction(spark, scratch):
    polls = [poll(1, 1, A, 100, duration_ms=None), poll(2, 1, A, 200, duration_ms=None),
             poll(3, 1, A, 2000, duration_ms=None)]
    sights = [sighting(10, 1, 5, A), sighting(11, 1, 1810, A)]
    folder = write_logs(spark, scratch, devices=[device(A)], runs=[run(1)], sightings=sights,
                        polls=polls)
    periods = rows(q.binding_intervals(spark, folder), "bound_at", "unbound_at", "sighting_id")
    assert periods == srt([(at(5), at(260), 10), (at(1810), None, 11)])
    changes = rows(q.device_state_changes(spark, folder), "event", "source_id", "strikes")
    assert changes == srt([("bound", 10, None), ("bound", 11, None), ("strike", 1, 1),
                              ("strike", 2, 2), ("strike", 3, 3), ("evicted", 2, 2)])
    alerts = dict(rows(q.timeout_alerts(spark, folder), "poll_id", "message"))
    assert alerts[2].startswith("Max connection/processing error retry hit.")
    assert alerts[3] == "Peripheral connection/processing timeout: bench - fern (%s)" % A


def test_unassigned_reasons_and_missing_report(spark, scratch):
    devices = [device(A, zone=1, pos=1, location="A", plant="p"),
               device(B, zone=1, pos=2, location="B", plant="q"),
               device(C, zone=1, pos=3, active=False), device("0d:00:00:00:00:0d", zone=2, pos=4),
               device("0E-00-00-00-00-0E ", zone=1, pos=5, active=False)]
    sights = [sighting(1, 1, 1, A.upper()), sighting(2, 1, 2, C), sighting(3, 1, 3, "0d:00:00:00:00:0d"),
              sighting(4, 1, 4, "0e:00:00:00:00:0e"), sighting(5, 1, 5, "ff:00:00:00:00:ff"),
              sighting(6, 1, 6, None), sighting(7, 1, 7, A, services=("180f",))]
    folder = write_logs(spark, scratch, devices=devices, runs=[run(1, "1")], sightings=sights)
    got = rows(q.unassigned_reasons(spark, folder), "sighting_id", "reason")
    assert got == srt([(1, "address_format"), (2, "inactive"), (3, "other_zone"),
                   (4, "address_format"), (5, "unregistered"), (6, "unregistered")])
    report = rows(q.missing_report(spark, folder), "run_id", "missing_count", "message")
    assert report == srt([(1, 2, f"Not able to find: A - p ({A}) B - q ({B}) ")])


def test_discovery_rounds_complete_then_exhausted(spark, scratch):
    sights = [sighting(1, 1, 10, A), sighting(2, 1, 95, B)]
    folder = write_logs(spark, scratch, devices=[device(A, pos=1), device(B, pos=2)],
                        runs=[run(1), run(2, "9")], sightings=sights)
    got = rows(q.discovery_rounds(spark, folder), "round", "status", "attempts", "ended_at",
               "bound", "missing")
    assert got == srt([(1, "complete", 2, at(95), 2, 0), (2, "exhausted", 3, at(2040), 2, 0)])
    counts = rows(q.device_counts(spark, folder), "run_id", "device_count", "no_devices")
    assert counts == srt([(1, 2, False), (2, 0, True)])


def test_pollable_and_sweeps(spark, scratch):
    polls = [poll(1, 1, A, 1200), poll(2, 1, A, 2400 + 30), poll(3, 1, B, 3700)]
    sights = [sighting(1, 1, 10, A), sighting(2, 1, 100, B)]
    folder = write_logs(spark, scratch, devices=[device(A, pos=1), device(B, pos=2)],
                        runs=[run(1)], sightings=sights, polls=polls)
    rosters = rows(q.sweep_rosters(spark, folder), "sweep_at", "device")
    assert rosters == srt([(at(1200), A), (at(1200), B), (at(2400), A), (at(2400), B),
                       (at(3600), A), (at(3600), B)])
    unpolled = rows(q.unpolled_devices(spark, folder), "sweep_at", "device")
    assert unpolled == srt([(at(1200), B), (at(2400), B), (at(3600), A)])
    gaps = rows(q.poll_intervals(spark, folder), "poll_id", "gap_ms")
    assert gaps == srt([(1, None), (2, 1_230_000), (3, None)])
    pollable = q.pollable_devices(spark, folder, at=dt.datetime(2026, 5, 1, 8, 1, 0,
                                                                tzinfo=dt.timezone.utc))
    assert rows(pollable, "device") == [(A,)]


def test_attempt_missing_log(spark, scratch):
    # A binds in attempt 1, B in attempt 2 of round 1; round 2 starts with both bound.
    sights = [sighting(1, 1, 10, A), sighting(2, 1, 95, B)]
    folder = write_logs(spark, scratch, devices=[device(A, pos=1, location="A", plant="p"),
                                                 device(B, pos=2, location="B", plant="q")],
                        runs=[run(1)], sightings=sights)
    got = rows(q.attempt_missing_log(spark, folder), "round", "attempt", "logged_at",
               "missing_count", "message")
    assert got == srt([(1, 1, at(60), 1, f"Not able to find: B - q ({B}) "),
                       (2, 1, at(1860), 0, "Not able to find: "),
                       (2, 2, at(1950), 0, "Not able to find: "),
                       (2, 3, at(2040), 0, "Not able to find: ")])


def test_no_eviction_without_an_initial_count(spark, scratch):
    from leafwatch.operators import health
    from leafwatch.plans.fleet import FleetLogs
    polls = [poll(1, 1, A, 100, duration_ms=None), poll(2, 1, A, 200, duration_ms=None)]
    folder = write_logs(spark, scratch, devices=[device(A)], runs=[run(1)], polls=polls)
    strikes = FleetLogs(spark, folder).strikes
    assert health.evictions(strikes).count() == 1
    assert health.evictions(strikes, max_strikes=None).count() == 0


def test_collector_log_lines(spark, scratch):
    sights = [sighting(1, 1, 10, A), sighting(2, 1, 20, "ff:00:00:00:00:ff")]
    polls = [poll(1, 1, A, 1200), poll(2, 1, A, 2400, mode=bytes.fromhex("c01f"))]
    folder = write_logs(spark, scratch, devices=[device(A, location="A", plant="p")],
                        runs=[run(1), run(2, "4,,x")], sightings=sights, polls=polls)
    got = rows(q.collector_log(spark, folder), "run_id", "event", "message")
    assert got == srt([
        (1, "unassigned", "Found device not assigned to zone: ff:00:00:00:00:ff"),
        (1, "found", f"Found peripheral: A - p ({A})"),
        (1, "found_all", "Found all devices"),
        (1, "not_found", "Not able to find: "),
        (1, "not_found", "Not able to find: "),
        (1, "not_found", "Not able to find: "),
        (1, "retry_limit", "Max discovery retry hit. Processing found peripheral(s)"),
        (1, "mode_mismatch", f"{A} failed to update to realtime mode"),
        (1, "strike", f"Peripheral connection/processing timeout: A - p ({A})"),
        (1, "saved", f"Saved data: A - p ({A})"),
        (2, "no_devices", "No devices assigned to zone 4,0,NaN")])


def test_duplicate_registry_id_does_not_double_readings(spark, scratch):
    folder = write_logs(spark, scratch,
                        devices=[device(A, pos=9, location="second"),
                                 device(A, pos=3, location="first")],
                        runs=[run(1)], polls=[poll(1, 1, A, 0)])
    got = rows(q.ingest_readings(spark, folder), "poll_id", "location")
    assert got == [(1, "first")]
    dup = rows(q.duplicate_registry_ids(spark, folder), "device", "rows", "first_pos", "positions")
    assert dup == [(A, 2, 3, [3, 9])]


def test_run_without_sightings_misses_everything(spark, scratch):
    folder = write_logs(spark, scratch, devices=[device(A, pos=1), device(B, pos=2)],
                        runs=[run(1)])
    rounds = rows(q.discovery_rounds(spark, folder), "round", "status", "bound", "missing")
    assert rounds == [(1, "exhausted", 0, 2), (2, "exhausted", 0, 2)]
    assert rows(q.missing_devices(spark, folder), "device") == srt([(A,), (B,)])
    outcome = rows(q.discovery_outcomes(spark, folder), "expected", "found", "missing", "complete")
    assert outcome == [(2, 0, 2, False)]


def test_polls_of_unknown_runs_give_no_summary(spark, scratch):
    folder = write_logs(spark, scratch, devices=[device(A)], runs=[run(1)],
                        polls=[poll(1, 1, A, 0), poll(2, 77, A, 0)])
    assert rows(q.run_summary(spark, folder), "run_id", "polls", "readings") == [(1, 1, 1)]


def test_poll_errors_name_the_failed_step(spark, scratch):
    polls = [poll(1, 1, A, 0), poll(2, 1, A, 0, duration_ms=None),
             poll(3, 1, A, 0, error_stage="connect"), poll(4, 1, A, 0, mode=bytes.fromhex("c01f")),
             poll(5, 1, None, 0, error_stage="disconnect")]
    folder = write_logs(spark, scratch, devices=[device(A)], runs=[run(1)], polls=polls)
    got = q.poll_error_log(spark, folder)
    assert rows(got, "poll_id", "step") == [(3, "connect"), (4, "mode"), (5, "disconnect")]
    assert got.filter("message IS NULL OR logged_at IS NULL").count() == 0


def test_runs_without_devices_log_no_sightings(spark, scratch):
    folder = write_logs(spark, scratch, devices=[device(A)], runs=[run(2, "99")],
                        sightings=[sighting(1, 2, 10, A)])
    assert rows(q.collector_log(spark, folder), "event") == [("no_devices",)]
