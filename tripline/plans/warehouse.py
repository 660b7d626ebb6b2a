"""Warehouse loads and table layouts.

* Monthly loads of lake months into a ``rides`` table: appending (a rerun
  duplicates, as a plain append does) or replacing the month (rerun-safe).
* One canonical rides table for the green and yellow feeds.
* External, materialized, typed and day-partitioned, clustered for-hire tables,
  and a comparison of what a one-month query reads on the plain and the
  partitioned layout.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripline.feeds import FHV_COLUMNS, GREEN, YELLOW
from tripline.functions import file_month, file_year, is_missing, parse_timestamp, to_nullable_int
from tripline.operators.aggregates import count_if, observed
from tripline.operators.filters import day_range
from tripline.plans.fhv import active_affiliated_bases
from tripline.plans.ingest import month_rows, parse_feed_times, with_file_month
from tripline.sinks.files import repartition_write
from tripline.sinks.tables import (
    external_table,
    materialize_table,
    partition_by_day,
    scan_footprint,
    table_append,
)
from tripline.sources.files import EXACT_TEXT_NULL, fractions_as_decimals, parquet_scan_typed

log = logging.getLogger(__name__)

LOAD_ID = "load_id"


@dataclass(frozen=True)
class LoadReport:
    """Missing passenger counts before and after the fill, and rows loaded."""

    load_id: str
    rows: int
    missing_before: int
    missing_after: int


def fill_passenger_count(df: DataFrame) -> DataFrame:
    """Replace NULL and NaN passenger counts by 0, in feeds that have them; no other column is filled."""
    return df.fillna({"passenger_count": 0}) if "passenger_count" in df.columns else df


def load_month(df: DataFrame, table: str, year: int, month: int, feed: str = "yellow") -> LoadReport:
    """Append one lake month to ``table`` after zero-filling missing passenger counts.

    Rows carry the ``load_id`` of the run, so the rows a run appended can be
    read back.  The counts of missing values before and after the fill and of
    rows loaded are gathered during the write itself (no second scan).
    Loading the same month twice leaves its rows twice, as any append does.
    """
    load_id = uuid.uuid4().hex
    rows = month_rows(df, feed, year, month)
    before = Observation()
    after = Observation()
    missing = count_if(is_missing("passenger_count") if "passenger_count" in df.columns else F.lit(False)).alias("missing")
    watched = rows.observe(before, missing)
    filled = fill_passenger_count(watched)
    filled = filled.observe(
        after,
        missing,
        F.count(F.lit(1)).alias("rows"),
    )
    table_append(filled.withColumn(LOAD_ID, F.lit(load_id)), table)
    counts_before = observed(before, ["missing"])
    counts_after = observed(after, ["missing", "rows"])
    report = LoadReport(load_id, counts_after["rows"], counts_before["missing"], counts_after["missing"])
    log.info("loaded %s rows into %s; missing passenger_count %s before, %s after",
             report.rows, table, report.missing_before, report.missing_after)
    return report


def loaded_rows(spark: SparkSession, table: str, load_id: str) -> DataFrame:
    """The rows one load appended, without the load id."""
    return spark.table(table).where(F.col(LOAD_ID) == F.lit(load_id)).drop(LOAD_ID)


def reload_months(spark: SparkSession, df: DataFrame, table: str,
                  months: Iterable[tuple[int, int]], feed: str = "yellow") -> None:
    """Load months into a table partitioned by year and month, replacing each loaded month.

    Every load overwrites only its own (year, month) partition, so repeating a
    load never duplicates rows, other months stay untouched, and a month that no
    longer has rows is emptied.  Replacement of a month is a single Spark job
    commit: readers see either the old or the new month's files once it ends.
    """
    for year, month in months:
        rows = with_file_month(fill_passenger_count(month_rows(df, feed, year, month)))
        if not spark.catalog.tableExists(table):
            rows.write.partitionBy("year", "month").saveAsTable(table)
            continue
        ordered = rows.select(*[c for c in spark.table(table).columns if c not in ("year", "month")])
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (year = {int(year)}, month = {int(month)}) SELECT * FROM {{rows}}", rows=ordered)


@dataclass(frozen=True)
class MissingCounts:
    """Missing passenger counts before and after the fill."""

    before: int
    after: int


def replace_months(spark: SparkSession, df: DataFrame, table: str, months: Iterable[tuple[int, int]]) -> MissingCounts:
    """Make the given months of ``table`` hold exactly the rows of ``df`` from their files, in one write.

    The table is partitioned by year and month and made on first use.  Missing
    passenger counts become 0.  A month without rows is emptied; all other
    months keep their files.
    """
    months = list(months)
    wanted = F.lit(False)
    for year, month in months:
        wanted |= F.col("source_file").contains(f"_tripdata_{year:04d}-{month:02d}")
    missing = count_if(is_missing("passenger_count") if "passenger_count" in df.columns else F.lit(False)).alias("missing")
    before, after = Observation(), Observation()
    # Counted behind the shuffle, so a stage that Spark runs again counts once.
    rows = with_file_month(df.where(wanted)).hint("rebalance", "year", "month").observe(before, missing)
    rows = fill_passenger_count(rows).observe(after, missing)
    if spark.catalog.tableExists(table):
        ordered = rows.select(*spark.table(table).columns)
        ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table)
        present = {(r["year"], r["month"]) for r in with_file_month(df.where(wanted).select("source_file")).select("year", "month").distinct().collect()}
        for year, month in set(months) - present:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (year = {int(year)}, month = {int(month)})")
    else:
        rows.write.partitionBy("year", "month").saveAsTable(table)
    return MissingCounts(observed(before, ["missing"])["missing"], observed(after, ["missing"])["missing"])


RIDES_COLUMNS = ("feed", "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count",
                 "PULocationID", "DOLocationID", "trip_distance", "tip_amount", "total_amount",
                 "payment_type", "year", "month")


def canonical_rides(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow rows under canonical names with a ``feed`` column.

    Times come from the ``lpep_``/``tpep_`` columns (green text parsed);
    passenger counts become whole numbers with NaN and NULL as NULL; year and
    month come from the file name.  Columns of one feed only are not carried.
    """
    frames = []
    for feed, df in (("green", green), ("yellow", yellow)):
        descriptor = GREEN if feed == "green" else YELLOW
        typed = parse_feed_times(df, descriptor)
        passengers = F.when(~is_missing("passenger_count"), F.col("passenger_count")).cast("long")
        frames.append(
            typed.select(
                F.lit(feed).alias("feed"),
                F.col("VendorID").cast("long").alias("VendorID"),
                F.col(descriptor.pickup).alias("pickup_datetime"),
                F.col(descriptor.dropoff).alias("dropoff_datetime"),
                passengers.alias("passenger_count"),
                F.col("PULocationID").cast("long").alias("PULocationID"),
                F.col("DOLocationID").cast("long").alias("DOLocationID"),
                F.col("trip_distance").cast("double").alias("trip_distance"),
                F.col("tip_amount").cast("double").alias("tip_amount"),
                F.col("total_amount").cast("double").alias("total_amount"),
                F.col("payment_type").cast("long").alias("payment_type"),
                file_year("source_file").alias("year"),
                file_month("source_file").alias("month"),
            )
        )
    return frames[0].unionByName(frames[1])


def write_rides(rides: DataFrame, table: str) -> None:
    """Create or replace the rides table partitioned by feed, year and month."""
    rides.hint("rebalance", "feed", "year", "month").write.mode("overwrite").partitionBy(
        "feed", "year", "month"
    ).saveAsTable(table)


# The seven for-hire columns as declared text, for external tables over raw files.
FHV_TEXT_DDL = ", ".join(f"`{c}` STRING" for c in FHV_COLUMNS)


def declare_fhv_parquet(spark: SparkSession, name: str, location: str) -> None:
    """External table over for-hire Parquet files with the seven columns declared as text."""
    external_table(spark, name, location, "parquet", FHV_TEXT_DDL)


def declare_fhv_csv(spark: SparkSession, name: str, location: str) -> None:
    """External table over for-hire CSV files with a header and detected column types.

    Fractional numbers are declared as decimals, so ids written ``123.0`` are
    exact.  Blanks around text, line breaks in it and empty text are kept.
    """
    options = {
        "header": "true",
        "multiLine": "true",
        "nullValue": EXACT_TEXT_NULL,
        "recursiveFileLookup": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    detected = fractions_as_decimals(spark.read.options(inferSchema="true", **options).csv(location).schema)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in detected.fields)
    external_table(spark, name, location, "csv", columns, options)


def rows_and_bases(table: DataFrame) -> DataFrame:
    """All rows and the exact number of distinct non-NULL dispatching bases as stored."""
    return table.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("dispatching_base_num").alias("dispatching_bases"),
    )


def typed_fhv(fhv: DataFrame) -> DataFrame:
    """For-hire trips with typed times, zone ids and shared-ride flag; bases stay text.

    ``dropOff_datetime`` becomes ``dropoff_datetime`` and the id columns take
    the canonical spelling.  Text that is not a time or a whole number fails
    the job; NULL stays NULL.
    """
    return fhv.select(
        "dispatching_base_num",
        parse_timestamp("pickup_datetime").alias("pickup_datetime"),
        parse_timestamp("dropOff_datetime").alias("dropoff_datetime"),
        to_nullable_int("PUlocationID", strict=True).alias("PULocationID"),
        to_nullable_int("DOlocationID", strict=True).alias("DOLocationID"),
        to_nullable_int("SR_Flag", strict=True).alias("SR_Flag"),
        "Affiliated_base_number",
    )


MERGED_FHV_TYPES = {c: "bigint" if c in ("PUlocationID", "DOlocationID", "SR_Flag") else "string" for c in FHV_COLUMNS}


def merge_fhv_months(spark: SparkSession, files: Iterable[str], name: str) -> None:
    """Create or replace one typed table from monthly for-hire Parquet files whose zone ids differ in type.

    Ids and flags become whole numbers; one that isn't fails the job, so no value is lost.
    """
    materialize_table(parquet_scan_typed(spark, files, MERGED_FHV_TYPES, strict=True, file_column="source_file"), name)


MERGED_FHV_SQL = """
SELECT * REPLACE (CAST(CAST(PUlocationID AS DECIMAL(38, 9)) AS BIGINT) AS PUlocationID, CAST(CAST(DOlocationID AS DECIMAL(38, 9)) AS BIGINT) AS DOlocationID,
                  CAST(CAST(SR_Flag AS DECIMAL(38, 9)) AS BIGINT) AS SR_Flag) FROM fhv_trips
"""


def materialize_fhv_plain(spark: SparkSession, source: str, name: str) -> None:
    """Create or replace a managed copy of a for-hire table, every column as it is."""
    materialize_table(spark.table(source).select(*FHV_COLUMNS), name)


def materialize_fhv_typed(fhv: DataFrame, name: str) -> None:
    """Create or replace a managed, typed for-hire table."""
    materialize_table(typed_fhv(fhv), name)


def partition_fhv_by_pickup_day(fhv: DataFrame, name: str) -> None:
    """Typed for-hire table partitioned by pickup day, clustered by affiliated base."""
    partition_by_day(typed_fhv(fhv), name, "pickup_datetime", "pickup_day", ("Affiliated_base_number",))


def partition_fhv_by_dropoff_day(fhv: DataFrame, name: str) -> None:
    """Typed for-hire table partitioned by dropoff day, clustered by dispatching base."""
    partition_by_day(typed_fhv(fhv), name, "dropoff_datetime", "dropoff_day", ("dispatching_base_num",))


def layout_scan_comparison(spark: SparkSession, plain: str, partitioned: str,
                           lo: str = "2019-03-01", hi: str = "2019-03-31") -> DataFrame:
    """Run the affiliated-bases range query on both layouts; report result rows, files and bytes read.

    On the partitioned table the query prunes to the days in range; files and
    bytes are measured on the scan with just that pruning applied.  On the
    plain table every file is read.
    """
    plain_df = spark.table(plain)
    part_df = spark.table(partitioned)
    plain_rows = active_affiliated_bases(plain_df, lo, hi).count()
    part_rows = active_affiliated_bases(part_df, lo, hi, day_col="pickup_day").count()
    plain_scan = scan_footprint(plain_df).first()
    part_scan = scan_footprint(part_df.where(day_range("pickup_day", lo, hi))).first()
    rows = [
        ("plain", plain_rows, plain_scan["files_read"], plain_scan["bytes_read"]),
        ("day_partitioned", part_rows, part_scan["files_read"], part_scan["bytes_read"]),
    ]
    return spark.createDataFrame(rows, "layout string, result_rows bigint, files_read bigint, bytes_read bigint")


def repartition_rows(df: DataFrame, uri: str, n: int = 12) -> None:
    """Rewrite rows as exactly ``n`` evenly filled Parquet files (see :func:`repartition_write`)."""
    repartition_write(df, uri, n)


# DuckDB forms of what the load and layout flows leave in their tables, over the stored tables.
_FILLED_YELLOW = """SELECT * REPLACE (CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 0.0
                                 ELSE passenger_count END AS passenger_count) FROM yellow_trips"""

LOAD_YELLOW_MONTH_SQL = f"""
SELECT * FROM ({_FILLED_YELLOW}) WHERE source_file = 'yellow_tripdata_2019-04.parquet'
"""

RELOAD_MONTHS_SQL = f"""
SELECT *, CAST(substr(source_file, 17, 4) AS INTEGER) AS year,
       CAST(substr(source_file, 22, 2) AS INTEGER) AS month
FROM ({_FILLED_YELLOW})
"""

CANONICAL_RIDES_SQL = """
SELECT 'green' AS feed, VendorID, strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       passenger_count, PULocationID, DOLocationID, trip_distance, tip_amount, total_amount, payment_type,
       CAST(substr(source_file, 16, 4) AS INTEGER) AS year, CAST(substr(source_file, 21, 2) AS INTEGER) AS month
FROM green_trips
UNION ALL
SELECT 'yellow', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN isnan(passenger_count) THEN NULL ELSE CAST(passenger_count AS BIGINT) END,
       PULocationID, DOLocationID, trip_distance, tip_amount, total_amount, payment_type,
       CAST(substr(source_file, 17, 4) AS INTEGER), CAST(substr(source_file, 22, 2) AS INTEGER)
FROM yellow_trips
"""

FHVHV_ROWS_SQL = "SELECT * FROM fhvhv_trips"

FHV_ROWS_AND_BASES_SQL = """
SELECT count(*) AS trips, count(DISTINCT dispatching_base_num) AS dispatching_bases FROM fhv_trips
"""

FHV_PLAIN_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, SR_Flag,
       Affiliated_base_number FROM fhv_trips
"""

FHV_TYPED_SQL = """
SELECT dispatching_base_num, strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       strptime(dropOff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       CAST(CAST(PUlocationID AS DECIMAL(38, 9)) AS BIGINT) AS PULocationID,
       CAST(CAST(DOlocationID AS DECIMAL(38, 9)) AS BIGINT) AS DOLocationID,
       CAST(CAST(SR_Flag AS DECIMAL(38, 9)) AS BIGINT) AS SR_Flag, Affiliated_base_number
FROM fhv_trips
"""

FHV_BY_PICKUP_DAY_SQL = f"SELECT *, CAST(pickup_datetime AS DATE) AS pickup_day FROM ({FHV_TYPED_SQL})"

FHV_BY_DROPOFF_DAY_SQL = f"SELECT *, CAST(dropoff_datetime AS DATE) AS dropoff_day FROM ({FHV_TYPED_SQL})"
