"""Every micro-batch of an audited ingest records what became of its readings."""

from leafwatch import schemas
from leafwatch.plans.fleet import FleetLogs
from leafwatch.sources import sinks
from leafwatch.streaming import jobs
from tests import fixtures as fx

SENSOR = "aa:00:00:00:00:01"  # made up for the test


def test_micro_batches_count_their_writes(spark, scratch):
    good = [fx.poll(k, 1, SENSOR, 60 * k) for k in range(1, 6)]
    data = fx.write_logs(spark, f"{scratch}/data", devices=[fx.device(SENSOR)], runs=[fx.run(1)],
                         polls=[*good, good[0], fx.poll(9, 1, SENSOR, 900, error_stage="connect")])
    fleet = FleetLogs(spark, data)
    reg = jobs.Registry.snapshot(fleet.runs, fleet.devices)
    out = f"{scratch}/out"

    def run(checkpoint):
        jobs.ingest_readings_stream(spark, f"{data}/polls.parquet", reg, out, f"{scratch}/{checkpoint}",
                                    audit=True).awaitTermination()
        return sorted(map(tuple, jobs.write_totals(spark, out).collect()))

    assert run("first") == [(0, 5, 0, 0)]
    assert run("first") == [(0, 5, 0, 0)]  # nothing new, so no micro-batch
    stored = sinks.read_output(spark, f"{out}/readings", schemas.READINGS)
    sinks.append_readings(spark.createDataFrame(stored.where("poll_id = 2").collect(), schemas.READINGS), f"{out}/readings")
    assert run("second") == [(0, 4, 1, 0), (0, 5, 0, 0)]
