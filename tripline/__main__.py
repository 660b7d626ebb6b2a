"""Command line entry points for the monthly flows.

    python -m tripline ingest  --feed green  --year 2019 --month 4 --source URI --lake URI [--format parquet|csv]
    python -m tripline backfill --feed fhv   --year 2019 --source URI --lake URI
    python -m tripline load    --feed yellow --year 2019 --month 4 --lake URI --table NAME [--replace]
    python -m tripline archive --feed fhv    --year 2019 --source URI --archive URI
    python -m tripline refresh --feed green  --source URI --root URI --table NAME

``--source`` is a folder of raw monthly CSV files (named like
``green_tripdata_2019-04.csv.gz``, searched recursively) whose header must
name the feed's columns.  ``load`` reads the month from the lake and appends
it to the table, or with ``--replace`` replaces that month in a table
partitioned by year and month.  ``refresh`` is meant for a schedule: it takes the
files that arrived since its last run to the archive, the lake, the table and a
report per pickup zone, all but the table below ``--root``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripline.feeds import FEEDS, raw_schema_ddl
from tripline.plans import ingest, refresh, warehouse
from tripline.session import configure
from tripline.sources.files import read_raw_csv


def _raw(spark: SparkSession, feed: str, source: str):
    return read_raw_csv(spark, source, raw_schema_ddl(feed), recursive=True)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripline")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "backfill", "load"):
        p = sub.add_parser(name)
        p.add_argument("--feed", required=True, choices=sorted(FEEDS))
        p.add_argument("--year", type=int, required=True)
        if name != "backfill":
            p.add_argument("--month", type=int, required=True)
        p.add_argument("--lake", required=True)
        if name in ("ingest", "backfill"):
            p.add_argument("--source", required=True)
            p.add_argument("--format", choices=("parquet", "csv"), default="parquet" if name == "ingest" else "csv")
        else:
            p.add_argument("--table", required=True)
            p.add_argument("--replace", action="store_true")
    p = sub.add_parser("archive")
    p.add_argument("--feed", required=True, choices=sorted(FEEDS))
    p.add_argument("--year", type=int, required=True)
    p.add_argument("--source", required=True)
    p.add_argument("--archive", required=True)
    p = sub.add_parser("refresh")
    p.add_argument("--feed", required=True, choices=sorted(FEEDS))
    p.add_argument("--source", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--table", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"tripline-{args.command}").getOrCreate())
    if args.command == "ingest":
        raw = _raw(spark, args.feed, args.source)
        if args.format == "parquet":
            report = ingest.ingest_month_parquet(raw, args.lake, args.feed, args.year, args.month)
        else:
            report = ingest.ingest_month_csv(raw, args.lake, args.feed, args.year, args.month)
        print(report.describe())
    elif args.command == "archive":
        print(ingest.archive_year(_raw(spark, args.feed, args.source), args.archive, args.feed, args.year).describe())
    elif args.command == "refresh":
        done = refresh.refresh_months(spark, args.source, args.feed, refresh.Stores.below(args.root, args.table))
        months = ", ".join(f"{year}-{month:02d}" for year, month in done.months)
        print(f"refreshed {months or 'nothing'}; missing passenger_count {done.missing.before} before, {done.missing.after} after")
    elif args.command == "backfill":
        report = ingest.backfill_year(_raw(spark, args.feed, args.source), args.lake, args.feed, args.year, args.format)
        print(report.describe())
    else:
        month = spark.read.parquet(f"{args.lake.rstrip('/')}/{args.feed}").where(
            f"year = {args.year} AND month = {args.month}"
        ).drop("year", "month")
        if args.replace:
            warehouse.reload_months(spark, month, args.table, [(args.year, args.month)], args.feed)
            print(f"replaced {args.year}-{args.month:02d} in {args.table}")
        else:
            load = warehouse.load_month(month, args.table, args.year, args.month, args.feed)
            print(f"loaded {load.rows} rows into {args.table}; missing passenger_count "
                  f"{load.missing_before} before, {load.missing_after} after")
    return 0


if __name__ == "__main__":
    sys.exit(main())
