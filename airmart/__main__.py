"""Command line: list the jobs, run one, or fill a warehouse table.

    python -m airmart list
    spark-submit airmart/__main__.py run lowest_spenders /data/airline --output /warehouse/r08
    python -m airmart publish /data/airline analytics.results --append
    python -m airmart load /data/airline airline_clean --buckets 512
    python -m airmart copy seats warehouse.seats --url jdbc:postgresql://host/db --user etl
    python -m airmart import-flights /warehouse/flights --url jdbc:postgresql://host/db --user etl

A source is a folder holding ``<table>.parquet`` for the seven tables, or
``catalog:<database>`` for tables that ``load`` wrote.  A target is a catalog
table, or a storage location if it has a slash.  A database password is read
from the environment variable that ``--password-variable`` names.
"""

from __future__ import annotations

import argparse
import os
import sys

from airmart.jobs import all_jobs
from airmart.plans import copies, load, mart
from airmart.session import get_session
from airmart.sources.model import load_model


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source")
    run.add_argument("--output", help="write the result here as Parquet, replacing it")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    publish = sub.add_parser("publish", help="write all reports into one results table")
    publish.add_argument("source")
    publish.add_argument("target")
    publish.add_argument("--append", action="store_true", help="add a copy, replace nothing")
    loading = sub.add_parser("load", help="load the extracts into clean catalog tables")
    loading.add_argument("source")
    loading.add_argument("database")
    loading.add_argument("--buckets", type=int, default=64)
    copy = sub.add_parser("copy", help="copy a relation of a database")
    copy.add_argument("table")
    copy.add_argument("target")
    copy.add_argument("--partition-column", help="numeric column to read ranges of in parallel")
    flights = sub.add_parser("import-flights", help="copy flights_v of a database by departure date")
    flights.add_argument("target")
    flights.add_argument("--table", default="flights_v")
    for command in (copy, flights):
        command.add_argument("--url", required=True)
        command.add_argument("--user")
        command.add_argument("--password-variable", default="AIRMART_PASSWORD")
        command.add_argument("--driver")
        command.add_argument("--partitions", type=int, default=16)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    jobs = all_jobs()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.command == "run" and args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    spark = get_session(f"airmart-{args.command}")
    if args.command == "run":
        result = jobs[args.job](spark, args.source)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "publish":
        mart.publish_results(load_model(spark, args.source), args.target,
                             "append" if args.append else "overwrite")
    elif args.command == "load":
        load.load_into_catalog(spark, args.source, args.database, args.buckets).show(truncate=False)
    else:
        login = {"user": args.user, "password": os.environ.get(args.password_variable),
                 "driver": args.driver, "num_partitions": args.partitions}
        if args.command == "copy":
            copies.copy_jdbc_table(spark, args.url, args.table, args.target,
                                   partition_column=args.partition_column, **login)
        else:
            copies.import_flights_from_database(spark, args.url, args.target, args.table, **login)
    return 0


if __name__ == "__main__":
    sys.exit(main())
