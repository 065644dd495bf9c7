"""Command line.

``python -m shiftwise list``
    the job names.
``python -m shiftwise run JOB DATA_DIR [--out PATH] [--show N]``
    run one named job over the roster tables in DATA_DIR; write its result
    as Parquet to PATH or print the first rows.
``python -m shiftwise ingest LANDING DATA_DIR STATE [--continuous]``
    stream shift export files arriving in LANDING into the state folder
    STATE (accepted rows, quarantine, daily totals, stream checkpoint),
    validating against staff and shifts in DATA_DIR. Without
    ``--continuous`` it processes what has landed and stops; rerun later to
    continue where it stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shiftwise.jobs import all_jobs
from shiftwise.sources import TableStore, read_table
from shiftwise.streaming.feed_ingest import ShiftFeedIngest, read_feed_stream, start_ingest


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shiftwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    ingest = sub.add_parser("ingest", help="stream landed shift export files into the roster")
    ingest.add_argument("landing")
    ingest.add_argument("data_dir")
    ingest.add_argument("state")
    ingest.add_argument("--files-per-batch", type=int, default=1)
    ingest.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "ingest":
        spark = SparkSession.builder.appName("shiftwise-ingest").getOrCreate()
        state = args.state.rstrip("/")
        job = ShiftFeedIngest(
            TableStore(spark, f"{state}/tables"),
            read_table(spark, args.data_dir, "staff"),
            read_table(spark, args.data_dir, "shifts"),
        )
        query = start_ingest(
            read_feed_stream(spark, args.landing, args.files_per_batch), job,
            f"{state}/checkpoint", available_now=not args.continuous,
        )
        query.awaitTermination()
        return 0

    jobs = all_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    spark = SparkSession.builder.appName(f"shiftwise-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
