"""The command-line runner writes what the queries return."""

from leafwatch.__main__ import main
from leafwatch.plans import queries
from leafwatch.session import cluster_conf
from leafwatch.streaming import jobs as streams
from leafwatch.streaming import state
from tests.compare import diff, spark_rows


def test_query_command_writes_the_query(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    main(["query", "run_summary", data, f"{scratch}/summary"])
    written = spark.read.parquet(f"{scratch}/summary")
    assert diff(spark_rows(written), spark_rows(queries.run_summary(spark, data))) == ""


def test_ingest_command(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    main(["ingest", data, f"{scratch}/out"])
    readings = spark.read.parquet(f"{scratch}/out/readings")
    assert readings.count() == queries.ingest_readings(spark, data).count()


def test_cluster_conf_sizes_partitions():
    conf = cluster_conf(100 * 2**40)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert int(cluster_conf(1)["spark.sql.shuffle.partitions"]) == 200


def test_discovery_command_writes_outcomes_and_logs(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    main(["discovery", data, f"{scratch}/disc"])
    outcomes = spark.read.parquet(f"{scratch}/disc/discovery_outcomes")
    assert diff(spark_rows(outcomes), spark_rows(queries.discovery_outcomes(spark, data))) == ""
    for name, query in [("unassigned_sightings", queries.unassigned_sightings),
                        ("missing_report", queries.missing_report),
                        ("discovery_rounds", queries.discovery_rounds)]:
        written = spark.read.parquet(f"{scratch}/disc/{name}")
        assert written.count() == query(spark, data).count(), name
    no_devices = spark.read.parquet(f"{scratch}/disc/no_device_runs")
    expected = queries.device_counts(spark, data).filter("no_devices").count()
    assert no_devices.count() == expected
    assert all(r["message"].startswith("No devices assigned to zone ") for r in no_devices.collect())


def test_stream_ingest_command(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    spark.read.parquet(f"{data}/polls.parquet").write.parquet(f"{scratch}/incoming")
    main(["stream-ingest", f"{scratch}/incoming", data, f"{scratch}/out", f"{scratch}/cp"])
    readings = spark.read.parquet(f"{scratch}/out/readings").drop("reading_date")
    want = queries.ingest_readings(spark, data).drop("reading_date")
    assert diff(spark_rows(readings.select(*want.columns)), spark_rows(want)) == ""


def test_stream_state_command(spark, data_root, scratch):
    data, out = f"{data_root}/sf0.001", f"{scratch}/out"
    for table in ("sightings", "polls"):
        spark.read.parquet(f"{data}/{table}.parquet").write.parquet(f"{scratch}/{table}")
    main(["stream-state", f"{scratch}/sightings", f"{scratch}/polls", data, out, f"{scratch}/checkpoint"])
    assert state.cycle_counts(spark, out).count() == queries.poll_cycles(spark, data).count()
    assert state.device_states(spark, out).count() == queries.device_state_changes(spark, data).count()
    assert streams.fleet_state(spark, out, "discovery_rounds").count() == queries.discovery_rounds(spark, data).count()
