"""Command-line runner for the batch jobs and queries.

    python -m leafwatch ingest    DATA_DIR OUT_DIR
    python -m leafwatch ingest-new DATA_DIR OUT_DIR
    python -m leafwatch discovery DATA_DIR OUT_DIR
    python -m leafwatch backfill  DATA_DIR READINGS_DIR FROM_DATE TO_DATE
    python -m leafwatch compact   READINGS_DIR [--target-mb 128]
    python -m leafwatch query     NAME DATA_DIR OUT_DIR
    python -m leafwatch stream-ingest POLLS_SOURCE DATA_DIR OUT_DIR CHECKPOINT [--continuous] [--audit]
    python -m leafwatch stream-state  SIGHTINGS_SOURCE POLLS_SOURCE DATA_DIR OUT_DIR CHECKPOINT

DATA_DIR holds devices, runs, sightings, polls and schedules as Parquet.
Set ``spark.checkpoint.dir`` (with ``--conf`` in spark-submit, or
``--checkpoint-dir``) to a shared folder; the jobs keep their registry
snapshots there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from leafwatch.plans import jobs, queries
from leafwatch.plans.fleet import FleetLogs
from leafwatch.session import build_session
from leafwatch.streaming import jobs as streams
from leafwatch.streaming import state


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leafwatch")
    parser.add_argument("--checkpoint-dir", help="shared folder for spark.checkpoint.dir, "
                        "when the session does not name one")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest", help="polls to readings and quarantined rejects")
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    p = sub.add_parser("ingest-new", help="the same for poll files that came since the last time")
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    p = sub.add_parser("discovery", help="per-run discovery outcomes and their logs")
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    p = sub.add_parser("backfill", help="recompute readings of a date range in place")
    p.add_argument("data_dir")
    p.add_argument("readings_dir")
    p.add_argument("from_date", type=dt.date.fromisoformat)
    p.add_argument("to_date", type=dt.date.fromisoformat)
    p = sub.add_parser("compact", help="merge the small files of a readings table")
    p.add_argument("readings_dir")
    p.add_argument("--target-mb", type=int, default=128)
    p = sub.add_parser("stream-ingest", help="readings, quarantine and latest readings from a "
                       "poll file stream")
    p.add_argument("polls_source")
    p.add_argument("data_dir", help="folder with the runs and devices tables")
    p.add_argument("out_dir")
    p.add_argument("checkpoint")
    p.add_argument("--continuous", action="store_true",
                   help="keep running with a 20-minute trigger instead of stopping when idle")
    p.add_argument("--audit", action="store_true",
                   help="record how many readings each micro-batch saved, doubled and lost")
    p = sub.add_parser("stream-state", help="round results, device states and cycle counts from "
                       "the sighting and poll file streams")
    p.add_argument("sightings_source")
    p.add_argument("polls_source")
    p.add_argument("data_dir", help="folder with the runs and devices tables")
    p.add_argument("out_dir")
    p.add_argument("checkpoint")
    p.add_argument("--continuous", action="store_true",
                   help="keep running with a 20-minute trigger instead of stopping when idle")
    p = sub.add_parser("query", help="run a named batch query and write it as Parquet")
    p.add_argument("name", choices=sorted(
        n for n, f in inspect.getmembers(queries, inspect.isfunction)
        if f.__module__ == queries.__name__ and not n.startswith("_")))
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    args = parser.parse_args(argv)

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    if args.command == "ingest":
        print(jobs.ingest_readings_job(spark, args.data_dir, f"{args.out_dir}/readings",
                                       f"{args.out_dir}/rejected_polls"))
    elif args.command == "ingest-new":
        print(jobs.ingest_new_polls_job(spark, args.data_dir, args.out_dir))
    elif args.command == "discovery":
        outcomes = jobs.discovery_job(spark, args.data_dir, args.out_dir)
        outcomes.write.mode("overwrite").parquet(f"{args.out_dir}/discovery_outcomes")
    elif args.command in ("stream-ingest", "stream-state"):
        fleet = FleetLogs(spark, args.data_dir)
        reg = streams.Registry.snapshot(fleet.runs, fleet.devices)
        if args.command == "stream-ingest":
            running = [streams.ingest_readings_stream(spark, args.polls_source, reg, args.out_dir,
                                                      args.checkpoint, keep_latest=True, audit=args.audit,
                                                      available_now=not args.continuous)]
        else:
            both = args.sightings_source, args.polls_source
            running = [job(spark, *sources, reg, args.out_dir, f"{args.checkpoint}/{job.__name__}",
                           available_now=not args.continuous)
                       for job, sources in [(streams.fleet_state_stream, both), (state.device_state_stream, both),
                                            (state.poll_cycles_stream, both[1:])]]
        if args.continuous:
            spark.streams.awaitAnyTermination()  # fails as soon as one of them does
        for query in running:
            query.awaitTermination()
    elif args.command == "backfill":
        jobs.backfill_readings_job(spark, args.data_dir, args.readings_dir, args.from_date,
                                   args.to_date)
    elif args.command == "compact":
        jobs.compact_readings_job(spark, args.readings_dir, args.target_mb * 2**20)
    else:
        getattr(queries, args.name)(spark, args.data_dir).write.mode("overwrite").parquet(
            args.out_dir)


if __name__ == "__main__":
    main()
