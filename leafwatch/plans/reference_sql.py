"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each constant is a complete statement over views named after the tables
(``devices``, ``runs``, ``sightings``, ``polls``, ``schedules``); the test
suite runs them in DuckDB and compares the results with the Spark queries.
They are written from the definitions, independently of the Spark code:
bytes are decoded from hex text, ordering rules use window functions and
sequential rules are spelled out per event.
"""

# Shared definitions, prefixed to the statements that need them.
_BASE = r"""
WITH
runs_d AS (SELECT DISTINCT run_id, zones, run_started_at FROM runs),
zone_rows AS (
  SELECT DISTINCT run_id, zone FROM (
    SELECT run_id,
      CASE WHEN t = '' THEN 0
           WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND TRY_CAST(t AS DOUBLE) = floor(TRY_CAST(t AS DOUBLE))
                AND TRY_CAST(t AS DOUBLE) BETWEEN -2147483648 AND 2147483647
           THEN CAST(TRY_CAST(t AS DOUBLE) AS INTEGER) END AS zone
    FROM (SELECT run_id, regexp_replace(tok, '^\s+|\s+$', '', 'g') AS t
          FROM runs_d, unnest(string_split(zones, ',')) AS u(tok)
          WHERE zones IS NOT NULL))
  WHERE zone IS NOT NULL),
expected AS (
  SELECT run_id, device, registry_pos, location, plant, zone, thresholdMoisture,
         thresholdFertilizer
  FROM (SELECT z.run_id, d.*, row_number() OVER (
          PARTITION BY z.run_id, d.device ORDER BY d.registry_pos) AS rn
        FROM zone_rows z JOIN devices d ON d.zone = z.zone AND d.active)
  WHERE rn = 1),
sight_d AS (SELECT DISTINCT sighting_id, run_id, seen_at, peripheral_id, service_uuids
            FROM sightings),
attempts AS (
  SELECT sighting_id, run_id, seen_at, peripheral_id, rnd AS round,
         CAST(q // 90000000 + 1 AS INTEGER) AS attempt, q // 1000 AS offset_ms, run_started_at
  FROM (SELECT s.*, r.run_started_at,
               epoch_us(s.seen_at) - epoch_us(r.run_started_at) AS o,
               CASE WHEN o >= 0 AND o < 240000000 THEN 1
                    WHEN o >= 1800000000 AND o < 2040000000 THEN 2 END AS rnd,
               o - CASE rnd WHEN 1 THEN 0 ELSE 1800000000 END AS q
        FROM sight_d s JOIN runs_d r ON s.run_id = r.run_id
        WHERE s.seen_at IS NOT NULL)
  WHERE rnd IS NOT NULL AND q % 90000000 < 60000000),
accepted AS (SELECT * FROM attempts a
             WHERE EXISTS (SELECT 1 FROM sight_d s
                           WHERE s.sighting_id = a.sighting_id
                             AND list_contains(s.service_uuids, 'fe95'))),
matched AS (
  SELECT a.sighting_id, a.run_id, a.seen_at, a.round, a.attempt, e.device, e.registry_pos,
         e.location, e.plant, e.zone, a.offset_ms
  FROM accepted a JOIN expected e ON a.run_id = e.run_id AND a.peripheral_id = e.device),
unassigned AS (
  SELECT a.sighting_id, a.run_id, a.seen_at, a.peripheral_id, a.round, a.attempt,
         'Found device not assigned to zone: ' || coalesce(a.peripheral_id, 'null') AS message
  FROM accepted a
  WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.sighting_id = a.sighting_id)),
first_s AS (
  SELECT run_id, device, sighting_id, seen_at AS bound_at, round, attempt, offset_ms
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, device
                                     ORDER BY seen_at, sighting_id) AS rn FROM matched)
  WHERE rn = 1),
polls_d AS (SELECT DISTINCT ON (poll_id) * FROM polls),
payloads AS (
  SELECT poll_id, run_id, device, started_at, read_at, duration_ms, error_stage,
    characteristics[list_position(list_transform(characteristics, lambda c: c.uuid),
                                  '00001a0200001000800000805f9b34fb')].value AS firmware,
    characteristics[list_position(list_transform(characteristics, lambda c: c.uuid),
                                  '00001a0000001000800000805f9b34fb')].value AS mode,
    characteristics[list_position(list_transform(characteristics, lambda c: c.uuid),
                                  '00001a0100001000800000805f9b34fb')].value AS data
  FROM polls_d),
classified AS (
  SELECT *,
    CASE WHEN duration_ms IS NULL THEN 'hung'
         WHEN error_stage = 'connect' THEN 'connect_error'
         WHEN firmware IS NULL THEN 'missing_characteristic'
         WHEN octet_length(firmware) = 0 THEN 'short_payload'
         WHEN mode IS NULL THEN 'missing_characteristic'
         WHEN hex(mode) <> 'A01F' THEN 'mode_mismatch'
         WHEN data IS NULL THEN 'missing_characteristic'
         WHEN octet_length(data) < 10 THEN 'short_payload'
         WHEN error_stage = 'disconnect' THEN 'disconnect_error'
         ELSE 'ok' END AS outcome
  FROM payloads),
flags AS (
  SELECT *, (duration_ms IS NULL OR duration_ms >= 60000) AS timed_out,
         (duration_ms IS NULL OR duration_ms >= 60000 OR outcome = 'mode_mismatch') AS strike,
         CASE WHEN duration_ms IS NULL OR duration_ms >= 60000 OR outcome = 'mode_mismatch'
              THEN started_at + INTERVAL 60 SECOND END AS strike_at
  FROM classified),
decoded AS (
  SELECT *,
    CASE WHEN octet_length(firmware) >= 1
         THEN CAST(('0x' || substr(hex(firmware), 1, 2))::BIGINT AS INTEGER) END AS battery,
    CASE WHEN octet_length(data) >= 10
         THEN ('0x' || substr(hex(data), 3, 2) || substr(hex(data), 1, 2))::BIGINT / 10.0 END
      AS temperature,
    CASE WHEN octet_length(data) >= 10
         THEN ('0x' || substr(hex(data), 13, 2) || substr(hex(data), 11, 2)
                    || substr(hex(data), 9, 2) || substr(hex(data), 7, 2))::BIGINT END AS lux,
    CASE WHEN octet_length(data) >= 10
         THEN CAST(('0x' || substr(hex(data), 15, 2))::BIGINT AS INTEGER) END AS moisture,
    CASE WHEN octet_length(data) >= 10
         THEN CAST(('0x' || substr(hex(data), 19, 2) || substr(hex(data), 17, 2))::BIGINT
                   AS INTEGER) END AS fertility
  FROM flags),
readings AS (
  SELECT p.read_at AS time, coalesce(e.device, '') AS device,
         coalesce(e.location, '') AS location, coalesce(e.plant, '') AS plant,
         coalesce(e.zone, 0) AS zone, coalesce(e.thresholdMoisture, 0) AS thresholdMoisture,
         coalesce(e.thresholdFertilizer, 0) AS thresholdFertilizer,
         p.battery, p.temperature, p.lux, p.moisture, p.fertility, p.run_id, p.poll_id,
         CAST(timezone('UTC', p.read_at) AS DATE) AS reading_date,
         p.started_at, p.duration_ms, p.timed_out
  FROM decoded p JOIN expected e ON p.run_id = e.run_id AND p.device = e.device
  WHERE p.outcome = 'ok' AND p.read_at IS NOT NULL),
strikes AS (
  SELECT poll_id, run_id, device, started_at, strike, strike_at,
         CAST(sum(CASE WHEN strike THEN 1 ELSE 0 END) OVER (
           PARTITION BY run_id, device ORDER BY started_at, poll_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS strikes
  FROM flags),
evictions AS (
  SELECT run_id, device, poll_id, strike_at AS evicted_at FROM strikes
  WHERE strike AND strikes = 2)
"""

# Binding periods, spelled out as a walk over ordered events: a period opens
# at a sighting while unbound (the first one, or the first after the
# eviction if the eviction came while bound) and closes at that eviction.
_INTERVALS = r""",
ev_events AS (
  SELECT m.run_id, m.device, min(m.seen_at) AS first_seen, any_value(v.evicted_at) AS evicted_at
  FROM matched m LEFT JOIN evictions v ON m.run_id = v.run_id AND m.device = v.device
  GROUP BY m.run_id, m.device),
open1 AS (
  SELECT f.run_id, f.device, f.bound_at, f.sighting_id, f.round, f.attempt,
         CASE WHEN v.evicted_at > f.bound_at THEN v.evicted_at END AS unbound_at
  FROM first_s f LEFT JOIN evictions v ON f.run_id = v.run_id AND f.device = v.device),
open2 AS (
  SELECT run_id, device, seen_at AS bound_at, sighting_id, round, attempt,
         CAST(NULL AS TIMESTAMPTZ) AS unbound_at
  FROM (SELECT m.*, row_number() OVER (PARTITION BY m.run_id, m.device
                                       ORDER BY m.seen_at, m.sighting_id) AS rn
        FROM matched m JOIN open1 o ON m.run_id = o.run_id AND m.device = o.device
        WHERE o.unbound_at IS NOT NULL AND m.seen_at >= o.unbound_at)
  WHERE rn = 1),
intervals AS (SELECT * FROM open1 UNION ALL SELECT * FROM open2)
"""

ACTIVE_IN_ZONES = """
SELECT * FROM devices WHERE active AND zone IN (1, 2, 3, 5)
"""

SCAN_DEVICES = "SELECT * FROM devices"

SCAN_SCHEDULES = """
SELECT DISTINCT *, coalesce(hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59, false) AS valid
FROM schedules
"""

SCAN_SIGHTINGS = "SELECT DISTINCT * FROM sightings"

SCAN_POLLS = "SELECT DISTINCT ON (poll_id) * FROM polls"

ZONE_ASSIGNMENTS = _BASE + "SELECT run_id, zone FROM zone_rows"

EXPECTED_DEVICES = _BASE + "SELECT * FROM expected"

DEVICE_COUNTS = _BASE + """
SELECT r.run_id, count(e.run_id) AS device_count, count(e.run_id) = 0 AS no_devices
FROM (SELECT DISTINCT run_id FROM runs) r LEFT JOIN expected e ON r.run_id = e.run_id
GROUP BY r.run_id
"""

DUPLICATE_REGISTRY_IDS = """
SELECT device, count(*) AS rows, min(registry_pos) AS first_pos,
       list_sort(list(registry_pos)) AS positions,
       count(*) FILTER (WHERE active) AS active_rows
FROM devices WHERE device IS NOT NULL GROUP BY device HAVING count(*) >= 2
"""

UNCOVERED_ZONES = _BASE + """
SELECT zone, count(*) AS active_rows, count(DISTINCT device) AS devices
FROM devices WHERE active AND zone IS NOT NULL
  AND zone NOT IN (SELECT zone FROM zone_rows)
GROUP BY zone
"""

REGISTRY_ADDRESS_CHECK = r"""
SELECT registry_pos, device, active,
  CASE WHEN device IS NULL THEN 'null'
       WHEN regexp_full_match(lower(replace(regexp_replace(device, '^\s+|\s+$', '', 'g'), '-', ':')),
                              '[0-9a-f]{2}(:[0-9a-f]{2}){5}') THEN 'fixable'
       ELSE 'malformed' END AS problem
FROM devices
WHERE device IS NULL OR NOT regexp_full_match(device, '[0-9a-f]{2}(:[0-9a-f]{2}){5}')
"""

SENSOR_SIGHTINGS = "SELECT DISTINCT * FROM sightings WHERE list_contains(service_uuids, 'fe95')"

SCAN_ATTEMPTS = _BASE + """
SELECT sighting_id, run_id, seen_at, peripheral_id, round, attempt, offset_ms FROM attempts
"""

DISTINCT_SIGHTINGS = _BASE + """
SELECT run_id, round, attempt, peripheral_id, first_seen_at, sighting_id, sightings FROM (
  SELECT run_id, round, attempt, peripheral_id, seen_at AS first_seen_at, sighting_id,
         count(*) OVER (PARTITION BY run_id, round, attempt, peripheral_id) AS sightings,
         row_number() OVER (PARTITION BY run_id, round, attempt, peripheral_id
                            ORDER BY seen_at, sighting_id) AS rn
  FROM accepted WHERE peripheral_id IS NOT NULL)
WHERE rn = 1
"""

MATCH_SIGHTINGS = _BASE + """
SELECT sighting_id, run_id, seen_at, round, attempt, device, registry_pos, location, plant, zone
FROM matched
"""

UNASSIGNED_SIGHTINGS = _BASE + "SELECT * FROM unassigned"

FIRST_SIGHTINGS = _BASE + """
SELECT run_id, device, sighting_id, bound_at, round, attempt FROM first_s
"""

MISSING_DEVICES = _BASE + """
SELECT e.run_id, e.device, e.registry_pos, e.location, e.plant, e.zone FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM first_s f WHERE f.run_id = e.run_id AND f.device = e.device)
"""

MISSING_REPORT = _BASE + """
SELECT run_id, count(*) AS missing_count,
       'Not able to find: ' || string_agg(
          coalesce(location, 'null') || ' - ' || coalesce(plant, 'null') || ' ('
          || coalesce(device, 'null') || ') ', '' ORDER BY registry_pos) AS message
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM first_s f WHERE f.run_id = e.run_id AND f.device = e.device)
GROUP BY run_id
"""

DISCOVERY_COVERAGE = _BASE + """
SELECT e.run_id, count(*) AS expected, count(f.run_id) AS found,
       count(*) = count(f.run_id) AS complete
FROM expected e LEFT JOIN first_s f ON e.run_id = f.run_id AND e.device = f.device
GROUP BY e.run_id
"""

TIME_TO_BIND = _BASE + """
SELECT run_id, device, round, attempt, offset_ms AS bind_offset_ms FROM first_s
"""

UNASSIGNED_REASONS = _BASE + r"""
SELECT u.sighting_id, u.run_id, u.peripheral_id,
  CASE WHEN EXISTS (SELECT 1 FROM devices d JOIN zone_rows z ON d.zone = z.zone
                    WHERE d.device = u.peripheral_id AND z.run_id = u.run_id) THEN 'inactive'
       WHEN EXISTS (SELECT 1 FROM devices d WHERE d.device = u.peripheral_id) THEN 'other_zone'
       WHEN EXISTS (SELECT 1 FROM devices d
                    WHERE lower(replace(regexp_replace(d.device, '^\s+|\s+$', '', 'g'), '-', ':'))
                        = lower(replace(regexp_replace(u.peripheral_id, '^\s+|\s+$', '', 'g'),
                                        '-', ':'))) THEN 'address_format'
       ELSE 'unregistered' END AS reason
FROM unassigned u
"""

UNREGISTERED_SENSORS = UNASSIGNED_REASONS.replace(
    "SELECT u.sighting_id, u.run_id, u.peripheral_id,",
    "SELECT peripheral_id, count(DISTINCT run_id) AS runs, count(*) AS sightings, "
    "min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at FROM ("
    "SELECT u.sighting_id, u.run_id, u.peripheral_id, u.seen_at,") + """
) WHERE reason = 'unregistered' AND peripheral_id IS NOT NULL GROUP BY peripheral_id
"""

EXTRACT_PAYLOADS = _BASE + """
SELECT poll_id, run_id, device, started_at, read_at, duration_ms, error_stage, firmware, mode,
       data FROM payloads
"""

REALTIME_POLLS = _BASE + """
SELECT poll_id, run_id, device, started_at, read_at, duration_ms, error_stage, firmware, mode,
       data FROM payloads WHERE hex(mode) = 'A01F'
"""

DECODE_BATTERY = _BASE + "SELECT poll_id, battery FROM decoded"

DECODE_MEASUREMENTS = _BASE + """
SELECT poll_id, temperature, lux, moisture, fertility FROM decoded
"""

DECODE_MEASUREMENTS_SIGNED = _BASE + """
SELECT poll_id,
  CASE WHEN temperature IS NULL THEN NULL
       WHEN temperature * 10 >= 32768 THEN (temperature * 10 - 65536) / 10.0
       ELSE temperature END AS temperature,
  lux, moisture, fertility FROM decoded
"""

CLASSIFY_POLLS = _BASE + "SELECT poll_id, run_id, device, started_at, outcome FROM classified"

FLAG_TIMEOUTS = _BASE + """
SELECT poll_id, run_id, device, started_at, outcome, timed_out, strike, strike_at FROM flags
"""

ENRICH_POLLS = _BASE + """
SELECT p.poll_id, p.run_id, p.device, e.registry_pos, e.location, e.plant, e.zone,
       e.thresholdMoisture, e.thresholdFertilizer
FROM polls_d p JOIN expected e ON p.run_id = e.run_id AND p.device = e.device
"""

SHAPE_READINGS = _BASE + """
SELECT p.poll_id, p.read_at AS time, coalesce(e.device, '') AS device,
       coalesce(e.location, '') AS location, coalesce(e.plant, '') AS plant,
       coalesce(e.zone, 0) AS zone, coalesce(e.thresholdMoisture, 0) AS thresholdMoisture,
       coalesce(e.thresholdFertilizer, 0) AS thresholdFertilizer,
       p.battery, p.temperature, p.lux, p.moisture, p.fertility, p.outcome
FROM decoded p JOIN expected e ON p.run_id = e.run_id AND p.device = e.device
"""

INGEST_READINGS = _BASE + """
SELECT time, device, location, plant, zone, thresholdMoisture, thresholdFertilizer, battery,
       temperature, lux, moisture, fertility, run_id, poll_id, reading_date FROM readings
"""

REJECTED_POLLS = _BASE + """
SELECT p.poll_id, p.run_id, p.device, p.started_at,
  CASE WHEN p.outcome <> 'ok' THEN p.outcome
       WHEN NOT EXISTS (SELECT 1 FROM expected e
                        WHERE e.run_id = p.run_id AND e.device = p.device) THEN 'not_expected'
       ELSE 'no_time' END AS reason
FROM classified p
WHERE p.poll_id NOT IN (SELECT poll_id FROM readings)
"""

LATE_READINGS = _BASE + """
SELECT poll_id, run_id, device, time, duration_ms FROM readings WHERE duration_ms >= 60000
"""

LATEST_READINGS = _BASE + """
SELECT device, poll_id, run_id, time, battery, temperature, lux, moisture, fertility FROM (
  SELECT *, row_number() OVER (PARTITION BY device ORDER BY time DESC, poll_id DESC) AS rn
  FROM readings) WHERE rn = 1
"""

DAILY_READING_VOLUME = _BASE + """
SELECT reading_date, device, count(*) AS readings, count(DISTINCT run_id) AS runs
FROM readings GROUP BY reading_date, device
"""

RUNNING_STRIKES = _BASE + """
SELECT poll_id, run_id, device, started_at, strike, strikes FROM strikes
"""

EVICTIONS = _BASE + "SELECT * FROM evictions"

BINDING_INTERVALS = _BASE + _INTERVALS + """
SELECT run_id, device, bound_at, unbound_at, sighting_id FROM intervals
"""

POLLABLE_DEVICES = _BASE + _INTERVALS + """
SELECT run_id, device, bound_at FROM intervals
WHERE bound_at <= TIMESTAMPTZ '2026-05-01 12:00:00+00'
  AND (unbound_at IS NULL OR TIMESTAMPTZ '2026-05-01 12:00:00+00' < unbound_at)
"""

DISCOVERY_ROUNDS = _BASE + _INTERVALS + """,
rounds AS (
  SELECT r.run_id, rn.round, r.run_started_at + to_microseconds(rn.start_us) AS R,
         r.run_started_at + to_microseconds(rn.start_us + 240000000) AS E,
         (SELECT count(*) FROM expected e WHERE e.run_id = r.run_id) AS expected
  FROM runs_d r, (VALUES (1, 0), (2, 1800000000)) rn(round, start_us)
  WHERE r.run_id IN (SELECT run_id FROM expected)),
open_at AS (
  SELECT k.run_id, k.round, count(i.device) AS bound, max(i.bound_at) AS latest,
         arg_max(i.attempt, i.bound_at) AS latest_attempt
  FROM rounds k LEFT JOIN intervals i ON i.run_id = k.run_id AND i.bound_at <= k.E
       AND (i.unbound_at IS NULL OR i.unbound_at > k.E)
  GROUP BY k.run_id, k.round)
SELECT k.run_id, k.round,
  CASE WHEN o.bound = k.expected AND o.latest >= k.R THEN 'complete' ELSE 'exhausted' END AS status,
  CASE WHEN o.bound = k.expected AND o.latest >= k.R THEN o.latest_attempt ELSE 3 END AS attempts,
  CASE WHEN o.bound = k.expected AND o.latest >= k.R THEN o.latest ELSE k.E END AS ended_at,
  k.expected, o.bound, k.expected - o.bound AS missing
FROM rounds k JOIN open_at o ON k.run_id = o.run_id AND k.round = o.round
"""

DEVICE_STATE_CHANGES = _BASE + _INTERVALS + """
SELECT run_id, device, 'bound' AS event, bound_at AS event_at, sighting_id AS source_id,
       CAST(NULL AS BIGINT) AS strikes FROM intervals
UNION ALL
SELECT run_id, device, 'strike', strike_at, poll_id, strikes FROM strikes WHERE strike
UNION ALL
SELECT run_id, device, 'evicted', evicted_at, poll_id, 2 FROM evictions
"""

TIMEOUT_ALERTS = _BASE + """
SELECT s.poll_id, s.run_id, s.device, s.strike_at, s.strikes,
  CASE WHEN s.strikes = 2
       THEN 'Max connection/processing error retry hit. Device needs manual reset: '
       ELSE 'Peripheral connection/processing timeout: ' END
  || coalesce(e.location, 'null') || ' - ' || coalesce(e.plant, 'null') || ' ('
  || coalesce(e.device, 'null') || ')' AS message
FROM strikes s LEFT JOIN expected e ON s.run_id = e.run_id AND s.device = e.device
WHERE s.strike
"""

SWEEP_ROSTERS = _BASE + _INTERVALS + """,
sweeps AS (
  SELECT r.run_id, r.run_started_at + to_microseconds(k * 1200000000) AS sweep_at
  FROM runs_d r JOIN (SELECT run_id, max(started_at) AS last_poll FROM polls GROUP BY run_id) l
       ON r.run_id = l.run_id,
       range(1, (epoch_us(l.last_poll) - epoch_us(r.run_started_at)) // 1200000000 + 1) t(k))
SELECT s.run_id, s.sweep_at, i.device FROM sweeps s JOIN intervals i
  ON s.run_id = i.run_id AND i.bound_at <= s.sweep_at
 AND (i.unbound_at IS NULL OR s.sweep_at < i.unbound_at)
"""

UNPOLLED_DEVICES = SWEEP_ROSTERS.replace(
    "SELECT s.run_id, s.sweep_at, i.device FROM sweeps s JOIN intervals i",
    "SELECT * FROM (SELECT s.run_id, s.sweep_at, i.device FROM sweeps s JOIN intervals i") + """
) q WHERE NOT EXISTS (SELECT 1 FROM polls p WHERE p.run_id = q.run_id AND p.device = q.device
                      AND p.started_at >= q.sweep_at
                      AND p.started_at < q.sweep_at + INTERVAL 20 MINUTE)
"""

# Sweeps of both kinds, what comes next in the run, and the polls of each.
_SWEEPS = DISCOVERY_ROUNDS.replace(
    "\nSELECT k.run_id, k.round,", ",\nresults AS (SELECT k.run_id, k.round,") + """),
round_rosters AS (
  SELECT r.run_id, r.round, r.ended_at AS sweep_at, i.device
  FROM results r JOIN intervals i ON i.run_id = r.run_id AND i.bound_at <= r.ended_at
       AND (i.unbound_at IS NULL OR r.ended_at < i.unbound_at)
  WHERE r.ended_at <= (SELECT max(started_at) FROM polls p WHERE p.run_id = r.run_id)),
""" + SWEEP_ROSTERS.removeprefix(_BASE + _INTERVALS + ",\n").replace(
    "\nSELECT s.run_id", ",\ntimer_rosters AS (SELECT s.run_id") + """),
rosters AS (SELECT run_id, sweep_at, device, 'timer' AS kind FROM timer_rosters
            UNION ALL SELECT run_id, sweep_at, device, 'round' FROM round_rosters),
timeline AS (
  SELECT *, lead(sweep_at) OVER (PARTITION BY run_id ORDER BY sweep_at) AS next_at
  FROM (SELECT run_id, sweep_at, kind, count(*) AS due FROM rosters GROUP BY ALL)),
swept AS (
  SELECT t.run_id, t.sweep_at, p.poll_id, p.device, p.started_at, p.duration_ms
  FROM timeline t JOIN polls_d p ON p.run_id = t.run_id AND p.started_at >= t.sweep_at
   AND p.started_at < t.sweep_at + INTERVAL 20 MINUTE
   AND (t.next_at IS NULL OR p.started_at < t.next_at))
"""

ROUND_SWEEP_ROSTERS = _SWEEPS + "SELECT * FROM round_rosters"

SWEEP_DURATIONS = _SWEEPS + """,
missed AS (
  SELECT run_id, sweep_at, count(*) AS unpolled FROM rosters r
  WHERE NOT EXISTS (SELECT 1 FROM swept s WHERE s.run_id = r.run_id AND s.sweep_at = r.sweep_at
                    AND s.device = r.device) GROUP BY ALL),
work AS (
  SELECT run_id, sweep_at, count(*) AS polls,
         max(epoch_us(started_at) + 1000 * least(coalesce(duration_ms, 60000), 60000)) AS done
  FROM swept GROUP BY ALL)
SELECT t.run_id, t.sweep_at, t.kind, t.due, coalesce(w.polls, 0) AS polls,
  coalesce(m.unpolled, 0) AS unpolled,
  t.sweep_at + to_microseconds(w.done - epoch_us(t.sweep_at)) AS finished_at,
  (w.done - epoch_us(t.sweep_at)) // 1000 AS took_ms,
  coalesce(w.done > epoch_us(t.next_at), false) AS overran
FROM timeline t LEFT JOIN work w ON w.run_id = t.run_id AND w.sweep_at = t.sweep_at
LEFT JOIN missed m ON m.run_id = t.run_id AND m.sweep_at = t.sweep_at
"""

POLL_GAPS_BY_CAUSE = _SWEEPS + """,
gaps AS (
  SELECT q.*, e.registry_pos FROM timer_rosters q
  JOIN expected e ON e.run_id = q.run_id AND e.device = q.device
  WHERE NOT EXISTS (SELECT 1 FROM polls p WHERE p.run_id = q.run_id AND p.device = q.device
                    AND p.started_at >= q.sweep_at
                    AND p.started_at < q.sweep_at + INTERVAL 20 MINUTE)),
places AS (
  SELECT s.run_id, s.sweep_at, e.registry_pos, f.timed_out
  FROM swept s JOIN flags f ON f.poll_id = s.poll_id
  JOIN expected e ON e.run_id = s.run_id AND e.device = s.device)
SELECT g.run_id, g.sweep_at, g.device,
  CASE WHEN count(*) FILTER (WHERE k.registry_pos > g.registry_pos) > 0 THEN 'passed_over'
       WHEN count(*) FILTER (WHERE k.registry_pos < g.registry_pos AND k.timed_out) > 0
       THEN 'overrun' ELSE 'not_reached' END AS cause,
  count(*) FILTER (WHERE k.registry_pos < g.registry_pos AND k.timed_out) AS overruns
FROM gaps g LEFT JOIN places k ON k.run_id = g.run_id AND k.sweep_at = g.sweep_at
GROUP BY g.run_id, g.sweep_at, g.device
"""

SIGNAL_BY_COLLECTOR = """
SELECT device, server_name, runs, sightings, mean_rssi, best_rssi,
  rank() OVER (PARTITION BY device ORDER BY mean_rssi DESC) AS place
FROM (SELECT s.peripheral_id AS device, r.server_name, count(DISTINCT s.run_id) AS runs,
             count(*) AS sightings, sum(s.rssi) / count(*) AS mean_rssi, max(s.rssi) AS best_rssi
      FROM (SELECT DISTINCT * FROM sightings WHERE list_contains(service_uuids, 'fe95')) s
      JOIN (SELECT DISTINCT run_id, server_name FROM runs) r ON r.run_id = s.run_id
      WHERE s.rssi IS NOT NULL AND r.server_name IS NOT NULL
        AND s.peripheral_id IN (SELECT device FROM devices)
      GROUP BY s.peripheral_id, r.server_name)
"""

THRESHOLD_SPELLS = _BASE + """,
needs AS (
  SELECT device, 'water' AS need, time, poll_id, moisture AS value, location, plant,
         coalesce(moisture < thresholdMoisture, false) AS low FROM readings
  UNION ALL
  SELECT device, 'fertilizer', time, poll_id, fertility, location, plant,
         coalesce(fertility < thresholdFertilizer, false) FROM readings),
placed AS (
  SELECT *, row_number() OVER w - row_number() OVER (
           PARTITION BY device, need, low ORDER BY time, poll_id) AS spell,
         lead(time) OVER w AS next_time
  FROM needs WINDOW w AS (PARTITION BY device, need ORDER BY time, poll_id))
SELECT device, need, first(poll_id ORDER BY time, poll_id) AS first_poll_id,
  min(time) AS started_at, last(next_time ORDER BY time, poll_id) AS ended_at,
  count(*) AS readings, min(value) AS lowest, last(location ORDER BY time, poll_id) AS location,
  last(plant ORDER BY time, poll_id) AS plant
FROM placed WHERE low GROUP BY device, need, spell
"""

DAILY_CONDITIONS = _BASE + """
SELECT reading_date, device, count(*) AS readings, min(t) AS temperature_min,
  avg(t) AS temperature_mean, max(t) AS temperature_max, avg(lux) AS lux_mean, max(lux) AS lux_max,
  min(moisture) AS moisture_min, avg(moisture) AS moisture_mean, max(moisture) AS moisture_max,
  min(fertility) AS fertility_min, avg(fertility) AS fertility_mean, max(fertility) AS fertility_max
FROM (SELECT *, CASE WHEN temperature > 3276.75 THEN (round(temperature * 10) - 65536) / 10
                ELSE temperature END AS t FROM readings)
GROUP BY reading_date, device
"""

POLL_INTERVALS = _BASE + """
SELECT poll_id, run_id, device, started_at,
  (epoch_us(started_at) - epoch_us(lag(started_at) OVER (
     PARTITION BY run_id, device ORDER BY started_at, poll_id))) // 1000 AS gap_ms
FROM polls_d
"""

POLL_CYCLES = _BASE + """
SELECT run_id, cycle, any_value(run_started_at) + to_microseconds(cycle * 1200000000) AS cycle_start,
  count(*) AS polls,
  count(*) FILTER (WHERE outcome = 'ok') AS ok,
  count(*) FILTER (WHERE outcome = 'connect_error') AS connect_error,
  count(*) FILTER (WHERE outcome = 'missing_characteristic') AS missing_characteristic,
  count(*) FILTER (WHERE outcome = 'short_payload') AS short_payload,
  count(*) FILTER (WHERE outcome = 'mode_mismatch') AS mode_mismatch,
  count(*) FILTER (WHERE outcome = 'disconnect_error') AS disconnect_error,
  count(*) FILTER (WHERE outcome = 'hung') AS hung,
  count(*) FILTER (WHERE timed_out) AS timed_out,
  count(*) FILTER (WHERE strike) AS strikes
FROM (SELECT f.*, r.run_started_at,
             (epoch_us(f.started_at) - epoch_us(r.run_started_at)) // 1200000000 AS cycle
      FROM flags f JOIN runs_d r ON f.run_id = r.run_id WHERE f.started_at >= r.run_started_at)
GROUP BY run_id, cycle
"""

POLL_OUTCOME_COUNTS = _BASE + """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS poll_date, outcome, count(*) AS polls,
       count(*) FILTER (WHERE timed_out) AS timed_out
FROM flags GROUP BY ALL
"""

RUN_SUMMARY = _BASE + """
SELECT r.run_id,
  (SELECT count(*) FROM expected e WHERE e.run_id = r.run_id) AS expected,
  (SELECT count(*) FROM first_s f WHERE f.run_id = r.run_id) AS found,
  (SELECT count(*) FROM expected e WHERE e.run_id = r.run_id)
    - (SELECT count(*) FROM first_s f WHERE f.run_id = r.run_id) AS missing,
  (SELECT count(*) FROM unassigned u WHERE u.run_id = r.run_id) AS unassigned,
  (SELECT count(*) FROM polls_d p WHERE p.run_id = r.run_id) AS polls,
  (SELECT count(*) FROM readings x WHERE x.run_id = r.run_id) AS readings,
  (SELECT count(*) FROM flags x WHERE x.run_id = r.run_id AND x.strike) AS strikes,
  (SELECT count(*) FROM evictions x WHERE x.run_id = r.run_id) AS evictions
FROM (SELECT DISTINCT run_id FROM runs) r
"""

DEVICE_RELIABILITY = _BASE + """,
pairs AS (SELECT run_id, device FROM expected WHERE device IS NOT NULL),
per AS (
  SELECT p.device,
    count(*) AS runs_expected,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM first_s f
                                   WHERE f.run_id = p.run_id AND f.device = p.device)) AS runs_found,
    sum((SELECT count(*) FROM flags x WHERE x.run_id = p.run_id AND x.device = p.device)) AS polls,
    sum((SELECT count(*) FROM readings x WHERE x.run_id = p.run_id AND x.device = p.device))
      AS readings,
    sum((SELECT count(*) FROM flags x WHERE x.run_id = p.run_id AND x.device = p.device
         AND x.strike)) AS strikes,
    sum((SELECT count(*) FROM evictions x WHERE x.run_id = p.run_id AND x.device = p.device))
      AS evictions
  FROM pairs p GROUP BY p.device)
SELECT device, runs_expected, runs_found, CAST(polls AS BIGINT) AS polls,
       CAST(readings AS BIGINT) AS readings, CAST(strikes AS BIGINT) AS strikes,
       CAST(evictions AS BIGINT) AS evictions,
       CASE WHEN polls > 0 THEN readings / polls END AS ok_share
FROM per
"""

DEVICE_LAST_SEEN = _BASE + """
SELECT d.device,
  (SELECT max(s.seen_at) FROM sightings s
   WHERE s.peripheral_id = d.device AND list_contains(s.service_uuids, 'fe95')) AS last_heard_at,
  (SELECT max(f.bound_at) FROM first_s f WHERE f.device = d.device) AS last_bound_at,
  (SELECT max(x.time) FROM readings x WHERE x.device = d.device) AS last_reading_at,
  (SELECT count(DISTINCT e.run_id) FROM expected e WHERE e.device = d.device) AS runs_expected
FROM (SELECT DISTINCT device FROM devices WHERE device IS NOT NULL) d
"""

def _outcomes() -> str:
    rounds_body = DISCOVERY_ROUNDS.split(",\nrounds AS (", 1)
    head = rounds_body[0]
    tail = "rounds AS (" + rounds_body[1]
    final_select = tail.index("\nSELECT k.run_id, k.round,")
    ctes = tail[:final_select]
    round_rows = tail[final_select:]
    return head + ",\n" + ctes + ",\nround_rows AS (" + round_rows + ")\n" + """
SELECT r.run_id,
  (SELECT count(*) FROM expected e WHERE e.run_id = r.run_id) AS expected,
  (SELECT count(*) FROM first_s f WHERE f.run_id = r.run_id) AS found,
  (SELECT count(*) FROM expected e WHERE e.run_id = r.run_id)
    - (SELECT count(*) FROM first_s f WHERE f.run_id = r.run_id) AS missing,
  CASE WHEN (SELECT count(*) FROM expected e WHERE e.run_id = r.run_id) > 0
       THEN (SELECT count(*) FROM expected e WHERE e.run_id = r.run_id)
          = (SELECT count(*) FROM first_s f WHERE f.run_id = r.run_id) END AS complete,
  (SELECT count(*) FROM unassigned u WHERE u.run_id = r.run_id) AS unassigned,
  (SELECT status FROM round_rows x WHERE x.run_id = r.run_id AND x.round = 1) AS round1_status,
  (SELECT status FROM round_rows x WHERE x.run_id = r.run_id AND x.round = 2) AS round2_status,
  (SELECT 'Not able to find: ' || string_agg(
          coalesce(location, 'null') || ' - ' || coalesce(plant, 'null') || ' ('
          || coalesce(device, 'null') || ') ', '' ORDER BY registry_pos)
   FROM expected e WHERE e.run_id = r.run_id AND NOT EXISTS (
     SELECT 1 FROM first_s f WHERE f.run_id = e.run_id AND f.device = e.device)) AS message
FROM (SELECT DISTINCT run_id FROM runs) r
"""


DISCOVERY_OUTCOMES = _outcomes()

# Approximate results are checked against exact values within a tolerance.
DISTINCT_PERIPHERALS_DAILY_EXACT = """
SELECT CAST(timezone('UTC', seen_at) AS DATE) AS day, count(*) AS sightings,
       CAST(count(DISTINCT peripheral_id) AS DOUBLE) AS distinct_estimate
FROM (SELECT DISTINCT sighting_id, seen_at, peripheral_id FROM sightings)
WHERE seen_at IS NOT NULL GROUP BY 1
"""

POLL_DURATION_QUANTILES_EXACT = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS polls,
  CAST(quantile_disc(duration_ms, 0.5) AS DOUBLE) AS p50,
  CAST(quantile_disc(duration_ms, 0.9) AS DOUBLE) AS p90,
  CAST(quantile_disc(duration_ms, 0.99) AS DOUBLE) AS p99
FROM (SELECT DISTINCT poll_id, started_at, duration_ms FROM polls)
WHERE duration_ms IS NOT NULL GROUP BY 1
"""

# Query name -> statement, for the queries whose result the SQL states exactly.
EXACT = {
    "scan_devices": SCAN_DEVICES,
    "scan_schedules": SCAN_SCHEDULES,
    "scan_sightings": SCAN_SIGHTINGS,
    "scan_polls": SCAN_POLLS,
    "active_in_zones": ACTIVE_IN_ZONES,
    "zone_assignments": ZONE_ASSIGNMENTS,
    "expected_devices": EXPECTED_DEVICES,
    "device_counts": DEVICE_COUNTS,
    "duplicate_registry_ids": DUPLICATE_REGISTRY_IDS,
    "uncovered_zones": UNCOVERED_ZONES,
    "registry_address_check": REGISTRY_ADDRESS_CHECK,
    "sensor_sightings": SENSOR_SIGHTINGS,
    "scan_attempts": SCAN_ATTEMPTS,
    "distinct_sightings": DISTINCT_SIGHTINGS,
    "match_sightings": MATCH_SIGHTINGS,
    "unassigned_sightings": UNASSIGNED_SIGHTINGS,
    "first_sightings": FIRST_SIGHTINGS,
    "missing_devices": MISSING_DEVICES,
    "missing_report": MISSING_REPORT,
    "discovery_coverage": DISCOVERY_COVERAGE,
    "time_to_bind": TIME_TO_BIND,
    "unassigned_reasons": UNASSIGNED_REASONS,
    "unregistered_sensors": UNREGISTERED_SENSORS,
    "extract_payloads": EXTRACT_PAYLOADS,
    "realtime_polls": REALTIME_POLLS,
    "decode_battery": DECODE_BATTERY,
    "decode_measurements": DECODE_MEASUREMENTS,
    "decode_measurements_signed": DECODE_MEASUREMENTS_SIGNED,
    "classify_polls": CLASSIFY_POLLS,
    "flag_timeouts": FLAG_TIMEOUTS,
    "enrich_polls": ENRICH_POLLS,
    "shape_readings": SHAPE_READINGS,
    "ingest_readings": INGEST_READINGS,
    "rejected_polls": REJECTED_POLLS,
    "late_readings": LATE_READINGS,
    "latest_readings": LATEST_READINGS,
    "daily_reading_volume": DAILY_READING_VOLUME,
    "running_strikes": RUNNING_STRIKES,
    "evictions": EVICTIONS,
    "binding_intervals": BINDING_INTERVALS,
    "pollable_devices": POLLABLE_DEVICES,
    "discovery_rounds": DISCOVERY_ROUNDS,
    "device_state_changes": DEVICE_STATE_CHANGES,
    "timeout_alerts": TIMEOUT_ALERTS,
    "sweep_rosters": SWEEP_ROSTERS,
    "unpolled_devices": UNPOLLED_DEVICES,
    "round_sweep_rosters": ROUND_SWEEP_ROSTERS,
    "sweep_durations": SWEEP_DURATIONS,
    "poll_gaps_by_cause": POLL_GAPS_BY_CAUSE,
    "signal_by_collector": SIGNAL_BY_COLLECTOR,
    "threshold_spells": THRESHOLD_SPELLS,
    "daily_conditions": DAILY_CONDITIONS,
    "poll_intervals": POLL_INTERVALS,
    "poll_cycles": POLL_CYCLES,
    "poll_outcome_counts": POLL_OUTCOME_COUNTS,
    "run_summary": RUN_SUMMARY,
    "device_reliability": DEVICE_RELIABILITY,
    "device_last_seen": DEVICE_LAST_SEEN,
    "discovery_outcomes": DISCOVERY_OUTCOMES,
}

READING_DOCUMENTS = _BASE + """
SELECT poll_id, CAST(json_object(
  'time', strftime(timezone('UTC', time), '%Y-%m-%dT%H:%M:%S.%g') || 'Z',
  'device', device, 'location', location, 'plant', plant, 'zone', zone,
  'thresholdMoisture', thresholdMoisture, 'thresholdFertilizer', thresholdFertilizer,
  'battery', battery, 'temperature', temperature, 'lux', lux, 'moisture', moisture,
  'fertility', fertility) AS VARCHAR) AS document
FROM readings
"""

# Readings of one week, as a backfill of 2026-05-01..2026-05-07 leaves them.
BACKFILL_READINGS = INGEST_READINGS + """
WHERE reading_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-07'
"""

# Audit of a table that stored every reading once, those of 2026-04-15 twice
# and lost those of 2026-06-30.
AUDIT_WRITES = _BASE + """
SELECT poll_id,
  CASE reading_date WHEN DATE '2026-04-15' THEN 2 WHEN DATE '2026-06-30' THEN 0 ELSE 1 END
    AS stored_count,
  reading_date NOT IN (DATE '2026-04-15', DATE '2026-06-30') AS saved_once,
  CASE WHEN reading_date NOT IN (DATE '2026-04-15', DATE '2026-06-30') THEN 'Saved data: '
       ELSE 'Failed to save data: ' END || location || ' - ' || plant || ' (' || device || ')'
    AS message
FROM readings
"""

EXACT.update({
    "reading_documents": READING_DOCUMENTS,
    "backfill_readings": BACKFILL_READINGS,
    "audit_writes": AUDIT_WRITES,
    "append_readings": INGEST_READINGS,
    "compact_readings": INGEST_READINGS,
    "ingest_readings_stream": INGEST_READINGS,
    "latest_readings_stream": LATEST_READINGS,
    "scan_attempts_stream": SCAN_ATTEMPTS,
    "unassigned_sightings_stream": UNASSIGNED_SIGHTINGS,
    "distinct_sightings_stream": DISTINCT_SIGHTINGS,
    "poll_cycles_stream": POLL_CYCLES,
    "discovery_rounds_stream": DISCOVERY_ROUNDS,
    "track_device_state": DEVICE_STATE_CHANGES,
})

ATTEMPT_MISSING_LOG = DISCOVERY_ROUNDS.replace(
    "\nSELECT k.run_id, k.round,\n  CASE WHEN o.bound",
    ",\nround_rows AS (SELECT k.run_id, k.round,\n  CASE WHEN o.bound", 1).replace("FROM rounds k JOIN open_at o ON k.run_id = o.run_id AND k.round = o.round\n",
             "FROM rounds k JOIN open_at o ON k.run_id = o.run_id AND k.round = o.round)\n", 1) + """,
attempt_ends AS (
  SELECT x.run_id, x.round, a.attempt,
         r.run_started_at + to_microseconds(CASE x.round WHEN 1 THEN 0 ELSE 1800000000 END
                                            + (a.attempt - 1) * 90000000 + 60000000) AS logged_at
  FROM round_rows x JOIN runs_d r ON x.run_id = r.run_id,
       (VALUES (1), (2), (3)) a(attempt)
  WHERE x.status = 'exhausted' OR a.attempt < x.attempts)
SELECT t.run_id, t.round, t.attempt, t.logged_at, count(e.registry_pos) AS missing_count,
       'Not able to find: ' || coalesce(string_agg(
          coalesce(e.location, 'null') || ' - ' || coalesce(e.plant, 'null') || ' ('
          || coalesce(e.device, 'null') || ') ', '' ORDER BY e.registry_pos)
          FILTER (WHERE e.registry_pos IS NOT NULL), '') AS message
FROM attempt_ends t LEFT JOIN expected e ON e.run_id = t.run_id
  AND NOT EXISTS (SELECT 1 FROM intervals i WHERE i.run_id = e.run_id AND i.device = e.device
                  AND i.bound_at <= t.logged_at
                  AND (i.unbound_at IS NULL OR i.unbound_at > t.logged_at))
GROUP BY t.run_id, t.round, t.attempt, t.logged_at
"""
EXACT["attempt_missing_log"] = ATTEMPT_MISSING_LOG

_ATTEMPT_FINAL = "\nSELECT t.run_id, t.round, t.attempt, t.logged_at, count(e.registry_pos)"
_ZONE_OF_TOKEN = r"""CASE WHEN regexp_replace(tok, '^\s+|\s+$', '', 'g') = '' THEN 0
  WHEN regexp_full_match(regexp_replace(tok, '^\s+|\s+$', '', 'g'),
                         '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
   AND TRY_CAST(regexp_replace(tok, '^\s+|\s+$', '', 'g') AS DOUBLE)
       = floor(TRY_CAST(regexp_replace(tok, '^\s+|\s+$', '', 'g') AS DOUBLE))
   AND TRY_CAST(regexp_replace(tok, '^\s+|\s+$', '', 'g') AS DOUBLE)
       BETWEEN -2147483648 AND 2147483647
  THEN CAST(TRY_CAST(regexp_replace(tok, '^\s+|\s+$', '', 'g') AS DOUBLE) AS INTEGER) END"""

# The step at which each failed poll gave up, in the order in which the steps are taken.
_POLL_ERRORS = r"""
SELECT poll_id, run_id, device, started_at + to_milliseconds(duration_ms) AS logged_at, outcome, step,
       coalesce(device, '') || CASE WHEN outcome = 'mode_mismatch'
         THEN ' failed to update to realtime mode' ELSE ' failed at step ' || step END AS message
FROM (SELECT *, CASE WHEN error_stage = 'connect' THEN 'connect'
                     WHEN firmware IS NULL OR octet_length(firmware) = 0 THEN 'firmware'
                     WHEN mode IS NULL OR hex(mode) <> 'A01F' THEN 'mode'
                     WHEN data IS NULL OR octet_length(data) < 10 THEN 'data'
                     ELSE 'disconnect' END AS step
      FROM classified WHERE outcome NOT IN ('ok', 'hung'))
"""
EXACT["poll_error_log"] = _BASE + _POLL_ERRORS

# Every log line of every run: the union of the lines each event produces.
COLLECTOR_LOG = ATTEMPT_MISSING_LOG.split(_ATTEMPT_FINAL)[0] + ",\nattempt_log AS (" \
    + _ATTEMPT_FINAL + ATTEMPT_MISSING_LOG.split(_ATTEMPT_FINAL)[1] + "),\npoll_errors AS (" \
    + _POLL_ERRORS + ")\n" + """
SELECT r.run_id, r.run_started_at AS logged_at, 'error' AS level, 'no_devices' AS event,
       CAST(NULL AS BIGINT) AS source_id,
       'No devices assigned to zone ' || array_to_string(list_transform(string_split(r.zones, ','),
          lambda tok: coalesce(CAST(""" + _ZONE_OF_TOKEN + """ AS VARCHAR), 'NaN')), ',')
         AS message
FROM runs_d r WHERE NOT EXISTS (SELECT 1 FROM expected e WHERE e.run_id = r.run_id)
UNION ALL
SELECT run_id, seen_at, 'info', 'unassigned', sighting_id, message FROM unassigned u
WHERE EXISTS (SELECT 1 FROM expected e WHERE e.run_id = u.run_id)
UNION ALL
SELECT i.run_id, i.bound_at, 'info', 'found', i.sighting_id,
       'Found peripheral: ' || coalesce(e.location, 'null') || ' - ' || coalesce(e.plant, 'null')
       || ' (' || coalesce(e.device, 'null') || ')'
FROM intervals i JOIN expected e ON i.run_id = e.run_id AND i.device = e.device
UNION ALL
SELECT run_id, ended_at, 'info', 'found_all', NULL, 'Found all devices' FROM round_rows
WHERE status = 'complete'
UNION ALL
SELECT run_id, logged_at, 'error', 'not_found', NULL, message FROM attempt_log
UNION ALL
SELECT run_id, ended_at, 'error', 'retry_limit', NULL,
       'Max discovery retry hit. Processing found peripheral(s)' FROM round_rows
WHERE status = 'exhausted'
UNION ALL
SELECT run_id, logged_at, 'error', outcome, poll_id, message FROM poll_errors
UNION ALL
SELECT s.run_id, s.strike_at, 'error', 'strike', s.poll_id,
  CASE WHEN s.strikes = 2
       THEN 'Max connection/processing error retry hit. Device needs manual reset: '
       ELSE 'Peripheral connection/processing timeout: ' END
  || coalesce(e.location, 'null') || ' - ' || coalesce(e.plant, 'null') || ' ('
  || coalesce(e.device, 'null') || ')'
FROM strikes s LEFT JOIN expected e ON s.run_id = e.run_id AND s.device = e.device
WHERE s.strike
UNION ALL
SELECT run_id, started_at + to_milliseconds(duration_ms), 'info', 'saved', poll_id,
       'Saved data: ' || location || ' - ' || plant || ' (' || device || ')' FROM readings
"""
EXACT["collector_log"] = COLLECTOR_LOG

# Pairs of polls of a sweep are compared one by one.
EXACT["sweep_order_check"] = _SWEEPS + """,
places AS (
  SELECT s.run_id, s.sweep_at, s.poll_id, s.started_at, e.registry_pos
  FROM swept s JOIN expected e ON e.run_id = s.run_id AND e.device = s.device),
checked AS (
  SELECT run_id, sweep_at, count(*) AS polls, count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM places o WHERE o.run_id = p.run_id AND o.sweep_at = p.sweep_at
       AND o.started_at < p.started_at AND o.registry_pos > p.registry_pos)) AS out_of_order
  FROM places p GROUP BY ALL),
durations AS (""" + SWEEP_DURATIONS.removeprefix(_SWEEPS + ",\n").replace(
    "missed AS (", "SELECT * FROM (WITH missed AS (", 1) + """))
SELECT d.run_id, d.sweep_at, d.kind, coalesce(c.polls, 0) AS polls, coalesce(c.out_of_order, 0) AS out_of_order,
  coalesce(c.out_of_order, 0) = 0 AS in_order,
  coalesce(lag(d.overran) OVER (PARTITION BY d.run_id ORDER BY d.sweep_at), false) AS after_overrun
FROM durations d LEFT JOIN checked c ON c.run_id = d.run_id AND c.sweep_at = d.sweep_at
"""

# What became of the reading that each sweep owes of each expected device, asked in order.
EXACT["reading_losses"] = SWEEP_ROSTERS.split("\nSELECT s.run_id, s.sweep_at")[0] + """,
due AS (
  SELECT s.run_id, s.sweep_at, e.device,
    CASE WHEN EXISTS (SELECT 1 FROM readings g WHERE g.run_id = s.run_id AND g.device = e.device
                      AND g.started_at >= s.sweep_at AND g.started_at < s.sweep_at + INTERVAL 20 MINUTE) THEN 'read'
         WHEN EXISTS (SELECT 1 FROM polls p WHERE p.run_id = s.run_id AND p.device = e.device
                      AND p.started_at >= s.sweep_at AND p.started_at < s.sweep_at + INTERVAL 20 MINUTE) THEN 'failed'
         WHEN EXISTS (SELECT 1 FROM intervals i WHERE i.run_id = s.run_id AND i.device = e.device
                      AND i.bound_at <= s.sweep_at AND (i.unbound_at IS NULL OR s.sweep_at < i.unbound_at)) THEN 'unpolled'
         WHEN EXISTS (SELECT 1 FROM intervals i WHERE i.run_id = s.run_id AND i.device = e.device
                      AND i.unbound_at <= s.sweep_at) THEN 'evicted' ELSE 'not_found' END AS fate
  FROM sweeps s JOIN expected e ON e.run_id = s.run_id WHERE e.device IS NOT NULL)
SELECT CAST(timezone('UTC', sweep_at) AS DATE) AS sweep_date, device, count(*) AS due,
  count(*) FILTER (WHERE fate = 'read') AS read, count(*) FILTER (WHERE fate = 'failed') AS failed,
  count(*) FILTER (WHERE fate = 'unpolled') AS unpolled, count(*) FILTER (WHERE fate = 'evicted') AS evicted,
  count(*) FILTER (WHERE fate = 'not_found') AS not_found
FROM due GROUP BY ALL
"""

# Between two neighbouring instants at which something changes, the holders are the same.
EXACT["contested_sensors"] = _BASE + _INTERVALS + """,
held AS (
  SELECT i.device, i.run_id, i.bound_at AS since, least(i.unbound_at, l.last_poll) AS until
  FROM intervals i JOIN (SELECT run_id, max(started_at) AS last_poll FROM polls GROUP BY run_id) l
    ON l.run_id = i.run_id WHERE i.bound_at < least(i.unbound_at, l.last_poll)),
slots AS (
  SELECT device, began, lead(began) OVER (PARTITION BY device ORDER BY began) AS next
  FROM (SELECT device, since AS began FROM held UNION SELECT device, until FROM held)),
busy AS (
  SELECT s.device, s.began, s.next, list(h.run_id) AS runs
  FROM slots s JOIN held h ON h.device = s.device AND h.since <= s.began AND h.until > s.began
  GROUP BY ALL HAVING count(DISTINCT h.run_id) > 1),
marked AS (
  SELECT *, coalesce(lag(next) OVER (PARTITION BY device ORDER BY began) = began, false) AS goes_on FROM busy),
numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY device ORDER BY began) AS n FROM marked)
SELECT device, min(began) AS started_at, max(next) AS ended_at,
       list_sort(list_distinct(flatten(list(runs)))) AS run_ids
FROM numbered GROUP BY device, n
"""

EXACT["plan_zones"] = "WITH signal AS (" + SIGNAL_BY_COLLECTOR + """),
sensors AS (SELECT DISTINCT zone, device FROM devices WHERE active AND device IS NOT NULL AND zone IS NOT NULL),
hosts AS (
  SELECT zone, server_name, count(*) AS heard, sum(round(mean_rssi * sightings)) / sum(sightings) AS mean_rssi
  FROM sensors JOIN signal USING (device) GROUP BY ALL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY heard DESC, mean_rssi DESC, server_name) AS place FROM hosts)
SELECT s.zone, b.server_name, s.sensors, coalesce(b.heard, 0) AS heard, b.mean_rssi
FROM (SELECT zone, count(*) AS sensors FROM sensors GROUP BY zone) s
LEFT JOIN best b ON b.zone = s.zone AND b.place = 1
"""
