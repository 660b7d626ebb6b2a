"""One scheduled run from newly arrived monthly files to a report.

New files go to the archive, the lake, the rides table and the report, in this
order, and are then written to a ledger.  Every step replaces whole months, so a
run that stops between two steps leaves its files out of the ledger, and the next
run takes them again without doubling a row.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.feeds import FEEDS, raw_schema_ddl
from tripline.functions import file_feed, file_month, file_name_from_path, file_year
from tripline.plans.ingest import archive_raw, lake_feed_uri, parse_feed_times, with_file_month
from tripline.plans.warehouse import MissingCounts, replace_months
from tripline.sinks.files import lake_publish
from tripline.sources.files import read_raw_csv

log = logging.getLogger(__name__)

LEDGER = "path string, modificationTime timestamp"


@dataclass(frozen=True)
class Stores:
    """Where a refresh keeps its results: folders for all but ``table``, a catalog table."""

    archive: str
    lake: str
    table: str
    report: str
    ledger: str

    @classmethod
    def below(cls, root: str, table: str) -> Stores:
        root = root.rstrip("/")
        return cls(f"{root}/archive", f"{root}/lake", table, f"{root}/report", f"{root}/ledger")


@dataclass(frozen=True)
class RefreshReport:
    """Months that a run replaced, and missing passenger counts before and after the fill."""

    months: tuple[tuple[int, int], ...]
    missing: MissingCounts


def landed_files(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """``path``, ``modificationTime``, ``year`` and ``month`` of a feed's files below ``landing``; no file is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing).select("path", "modificationTime")
    name = file_name_from_path("path")
    return found.where(file_feed(name) == feed).select("path", "modificationTime", file_year(name).alias("year"), file_month(name).alias("month"))


def read_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The Parquet files of a folder, or no rows before the first was written."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def refresh_months(spark: SparkSession, landing: str, feed: str, stores: Stores) -> RefreshReport:
    """Take every file below ``landing`` that the ledger lacks, or that changed since.

    A month is rebuilt from all of its files, so it may arrive in several.
    """
    files = landed_files(spark, landing, feed)
    new = files.join(read_or_empty(spark, stores.ledger, LEDGER), ["path", "modificationTime"], "left_anti")
    # Monthly files: a few for each month of service.
    taken = files.join(new.select("year", "month").distinct(), ["year", "month"], "left_semi").collect()
    if not taken:
        return RefreshReport((), MissingCounts(0, 0))
    months = sorted({(r["year"], r["month"]) for r in taken})
    raw = read_raw_csv(spark, [r["path"] for r in taken], raw_schema_ddl(feed))
    archive_raw([raw], stores.archive)
    typed = with_file_month(parse_feed_times(raw, FEEDS[feed]))
    lake = lake_feed_uri(stores.lake, feed)
    lake_publish(typed, lake, ("year", "month"), "parquet", "gzip")
    published = spark.read.schema(typed.schema).parquet(lake).drop("year", "month")
    missing = replace_months(spark, published, stores.table, months)
    publish_report(spark.table(stores.table), months, stores.report)
    spark.createDataFrame([(r["path"], r["modificationTime"]) for r in taken], LEDGER).coalesce(1).write.mode("append").parquet(stores.ledger)
    log.info("refreshed %s; missing passenger_count %s before, %s after", months, missing.before, missing.after)
    return RefreshReport(tuple(months), missing)


REPORT = "PULocationID bigint, trips bigint, passengers bigint, revenue double, year int, month int"


def pickup_zone_report(rides: DataFrame) -> DataFrame:
    """Trips, passengers and revenue of each month and pickup zone (NULL is a zone); refunds count as negative revenue."""
    grouped = rides.groupBy("PULocationID", "year", "month")
    return grouped.agg(F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").cast("long").alias("passengers"), F.sum("total_amount").alias("revenue"))


def publish_report(rides: DataFrame, months: list[tuple[int, int]], folder: str) -> None:
    """Replace the report's rows for ``months``; only their partitions of ``rides`` are read."""
    wanted = F.lit(False)
    for year, month in months:
        wanted |= (F.col("year") == year) & (F.col("month") == month)
    report = pickup_zone_report(rides.where(wanted))
    lake_publish(report.select("PULocationID", "trips", "passengers", "revenue", "year", "month"), folder)


def read_report(spark: SparkSession, stores: Stores) -> DataFrame:
    return read_or_empty(spark, stores.report, REPORT).select("year", "month", "PULocationID", "trips", "passengers", "revenue")


GREEN_PICKUP_ZONE_REPORT_SQL = """
SELECT CAST(substr(source_file, 16, 4) AS INTEGER) AS year, CAST(substr(source_file, 21, 2) AS INTEGER) AS month, PULocationID,
       count(*) AS trips, CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS passengers, sum(total_amount) AS revenue
FROM green_trips GROUP BY 1, 2, 3
"""
