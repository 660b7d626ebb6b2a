"""Jobs for the ingest, load and table-layout flows.

Each job writes into a fresh folder (or catalog database) under the
session's shared checkpoint folder, then returns what it wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.types import IntegerType

from tripline.feeds import FHV_COLUMNS, FEEDS
from tripline.functions import file_year
from tripline.plans import ingest, trip_mart, warehouse
from tripline.plans import fhv as fhv_plans
from tripline.plans import yellow as yellow_plans
from tripline.session import configure, run_database, run_folder
from tripline.sources.files import (
    EXACT_TEXT_NULL,
    csv_scan_strings,
    lake_month_scan,
    read_table,
    text_schema,
)

TRIP_TABLES = ("fhv_trips", "fhvhv_trips", "green_trips", "yellow_trips")


def _or_empty(spark: SparkSession, read: Callable[[], DataFrame], schema: StructType | str) -> DataFrame:
    """What a job wrote, read back; no rows at all when it had nothing to write (no folder was made)."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        return spark.createDataFrame([], schema)



def ingest_green_month_to_lake(spark: SparkSession, data_dir: str, year: int = 2019,
                               month: int = 4) -> DataFrame:
    """Publish one green month as gzip Parquet with parsed times; return the published month."""
    configure(spark)
    lake = run_folder(spark, "lake")
    green = read_table(spark, data_dir, "green_trips")
    ingest.ingest_month_parquet(green, lake, "green", year, month)
    expected = ingest.parse_feed_times(green, FEEDS["green"]).schema
    return _or_empty(spark, lambda: lake_month_scan(spark, lake, "green", year, month).drop("year", "month"), expected)


def ingest_fhv_month_to_lake_csv(spark: SparkSession, data_dir: str, year: int = 2019,
                                 month: int = 1) -> DataFrame:
    """Copy one for-hire month to the lake as header CSV; return the month read back as text."""
    configure(spark)
    lake = run_folder(spark, "lake")
    ingest.ingest_month_csv(read_table(spark, data_dir, "fhv_trips"), lake, "fhv", year, month)
    return _or_empty(spark, lambda: csv_scan_strings(spark, f"{lake}/fhv/year={year}/month={month}"),
                     text_schema(FHV_COLUMNS))


def backfill_fhv_year(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Backfill every for-hire month of a year into the CSV lake; return the lake's rows."""
    configure(spark)
    lake = run_folder(spark, "lake")
    ingest.backfill_year(read_table(spark, data_dir, "fhv_trips"), lake, "fhv", year)
    schema = text_schema(FHV_COLUMNS).add("year", IntegerType()).add("month", IntegerType())
    return _or_empty(spark, lambda: (
        spark.read.schema(schema).option("header", True).option("multiLine", True).option("nullValue", EXACT_TEXT_NULL)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(f"{lake}/fhv")
    ), schema)


def archive_raw_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every feed's raw rows as gzip CSV, year by year; return data rows per feed, year and month read back."""
    configure(spark)
    archive = run_folder(spark, "archive")
    columns = {}
    for table in TRIP_TABLES:
        raw, feed = read_table(spark, data_dir, table), table.split("_")[0]
        years = raw.select(file_year("source_file")).distinct().collect()
        for (year,) in years:
            ingest.archive_year(raw, archive, feed, year)
            columns[feed] = [c for c in raw.columns if c != "source_file"]
    if not columns:
        return spark.createDataFrame([], "feed string, year int, month int, rows bigint")
    return ingest.archived_row_counts(spark, archive, columns)


def load_yellow_month_to_warehouse(spark: SparkSession, data_dir: str, year: int = 2019,
                                   month: int = 4) -> DataFrame:
    """Append one yellow month, zero-filled, to the warehouse rides table; return the appended rows."""
    configure(spark)
    table = f"{run_database(spark, 'warehouse')}.rides"
    report = warehouse.load_month(read_table(spark, data_dir, "yellow_trips"), table, year, month)
    return warehouse.loaded_rows(spark, table, report.load_id)


def reload_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every yellow file month, latest first, then the first two again; return the final table.

    The repeats and the out-of-order loads show that replacing a month never
    duplicates it.  The month list is the small set of file months present.
    """
    configure(spark)
    table = f"{run_database(spark, 'warehouse')}.rides"
    yellow = read_table(spark, data_dir, "yellow_trips")
    months = sorted(
        ((r["year"], r["month"]) for r in ingest.with_file_month(yellow.select("source_file"))
         .select("year", "month").distinct().collect()),
        reverse=True,
    )
    warehouse.reload_months(spark, yellow, table, months + months[:2])
    expected = ingest.with_file_month(yellow).schema
    return _or_empty(spark, lambda: spark.table(table), expected)


def unify_feeds_to_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write green and yellow trips as one canonical rides table; return the table."""
    configure(spark)
    table = f"{run_database(spark, 'warehouse')}.rides"
    rides = warehouse.canonical_rides(
        read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "yellow_trips")
    )
    warehouse.write_rides(rides, table)
    return spark.table(table).select(*warehouse.RIDES_COLUMNS)


def repartition_fhvhv_to_parquet(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Rewrite the high-volume trips as ``n`` evenly filled Parquet files; return them read back."""
    configure(spark)
    out = run_folder(spark, "fhvhv-parquet")
    warehouse.repartition_rows(read_table(spark, data_dir, "fhvhv_trips"), out, n)
    return spark.read.parquet(out)


def fhv_external_table_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare an external text table over the for-hire Parquet file; count rows and bases."""
    configure(spark)
    name = f"{run_database(spark, 'external')}.fhv_parquet"
    warehouse.declare_fhv_parquet(spark, name, f"{data_dir.rstrip('/')}/fhv_trips.parquet")
    return warehouse.rows_and_bases(spark.table(name))


def materialize_fhv_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the external for-hire table as a managed table; return its rows."""
    configure(spark)
    db = run_database(spark, "warehouse")
    warehouse.declare_fhv_parquet(spark, f"{db}.fhv_external", f"{data_dir.rstrip('/')}/fhv_trips.parquet")
    warehouse.materialize_fhv_plain(spark, f"{db}.fhv_external", f"{db}.fhv_plain")
    return spark.table(f"{db}.fhv_plain")


def materialize_fhv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize typed for-hire trips as a managed table; return its rows."""
    configure(spark)
    name = f"{run_database(spark, 'warehouse')}.fhv_typed"
    warehouse.materialize_fhv_typed(read_table(spark, data_dir, "fhv_trips"), name)
    return spark.table(name)


def partition_fhv_by_pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pickup-day partitioned, affiliated-base clustered table; return its rows."""
    configure(spark)
    name = f"{run_database(spark, 'warehouse')}.fhv_by_pickup_day"
    warehouse.partition_fhv_by_pickup_day(read_table(spark, data_dir, "fhv_trips"), name)
    return spark.table(name)


def partition_fhv_by_dropoff_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dropoff-day partitioned, dispatching-base clustered table; return its rows."""
    configure(spark)
    name = f"{run_database(spark, 'warehouse')}.fhv_by_dropoff_day"
    warehouse.partition_fhv_by_dropoff_day(read_table(spark, data_dir, "fhv_trips"), name)
    return spark.table(name)


def _agreed(plain: DataFrame, by_day: DataFrame) -> DataFrame:
    """The answer of a day-partitioned table, once the plain table has given the same."""
    if not plain.exceptAll(by_day).isEmpty() or not by_day.exceptAll(plain).isEmpty():
        raise RuntimeError("the plain and the day-partitioned table give different answers")
    return by_day


def active_affiliated_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct affiliated bases of for-hire trips picked up in March 2019 (31 March only at midnight), from both layouts."""
    by_day = partition_fhv_by_pickup_day(spark, data_dir)
    plain = fhv_plans.active_affiliated_bases(read_table(spark, data_dir, "fhv_trips"))
    return _agreed(plain, fhv_plans.active_affiliated_bases(by_day, day_col="pickup_day"))


def trips_for_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips of three dispatching bases dropped off from 1 January to 31 March 2019, from both layouts."""
    by_day = partition_fhv_by_dropoff_day(spark, data_dir)
    plain = fhv_plans.trips_for_bases(read_table(spark, data_dir, "fhv_trips"))
    return _agreed(plain, fhv_plans.trips_for_bases(by_day, day_col="dropoff_day"))


def layout_scan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare files and bytes read by the March affiliated-bases query on both layouts."""
    configure(spark)
    db = run_database(spark, "layout")
    fhv = read_table(spark, data_dir, "fhv_trips")
    warehouse.materialize_fhv_typed(fhv, f"{db}.fhv_plain")
    warehouse.partition_fhv_by_pickup_day(fhv, f"{db}.fhv_by_pickup_day")
    return warehouse.layout_scan_comparison(spark, f"{db}.fhv_plain", f"{db}.fhv_by_pickup_day")


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split yellow trips into a clean lake and a quarantine with reasons; return the quarantine."""
    configure(spark)
    root = run_folder(spark, "quality")
    yellow = read_table(spark, data_dir, "yellow_trips")
    yellow_plans.split_quarantine(yellow, read_table(spark, data_dir, "zones"), root)
    expected = yellow.select(*yellow_plans.YELLOW_TABLE_COLUMNS).schema.add("reason", "string")
    return _or_empty(
        spark,
        lambda: spark.read.parquet(f"{root}/outcome=quarantine").select(*yellow_plans.YELLOW_TABLE_COLUMNS, "reason"),
        expected,
    )


def zone_day_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per zone and day pickup table for dashboards, partitioned by pickup day; return it."""
    configure(spark)
    out = run_folder(spark, "zone-day-pickups")
    result = yellow_plans.zone_day_pickups(read_table(spark, data_dir, "yellow_trips"), read_table(spark, data_dir, "zones"))
    # One day holds at most one row per pickup zone id, so gathering a day into one
    # writer is bounded and gives one file per day instead of one per day and task.
    result.repartition("pickup_day").write.mode("overwrite").partitionBy("pickup_day").parquet(out)
    return _or_empty(spark, lambda: spark.read.parquet(out).select(*result.columns), result.schema)


def trip_mart_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting table of all feeds, its rejected trips and its count of every file's rows; return the table."""
    configure(spark)
    feeds = {t.split("_")[0]: read_table(spark, data_dir, t) for t in TRIP_TABLES}
    return trip_mart.build_trip_mart(feeds, read_table(spark, data_dir, "zones"), run_folder(spark, "trip-mart")).trips
