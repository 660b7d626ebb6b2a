"""One reporting table for the trips of all feeds: no repeats, zone names, and impossible trips set aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.feeds import FEEDS
from tripline.functions import file_month_end, file_month_start
from tripline.operators.aggregates import count_if
from tripline.operators.joins import join_both_zones
from tripline.plans.trips import canonical
from tripline.session import setting

COLUMNS = (
    "feed", "year", "month", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone", "trip_distance", "total_amount",
)
OPEN_FILES = 16


@dataclass(frozen=True)
class TripMart:
    """The parts of a mart below one folder, each read on its own."""

    trips: DataFrame
    rejected: DataFrame
    files: DataFrame


def checked_trips(feeds: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Distinct trips of all feeds with zone names, ``copies`` (rows they stood for) and ``broken`` rules.

    ``feeds`` maps feed names to raw tables.  Rows that are equal in every stored
    column are one trip.  The rules: both times are there, the dropoff isn't
    before the pickup, the pickup lies in the month of its file, and zone ids
    are in the lookup unless they are missing.

    Trips are gathered by feed, year and month, a large month in several tasks,
    before they get their names, so that a write by month shuffles ids only.
    """
    parts = None
    for name, raw in feeds.items():
        distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
        part = canonical(distinct, FEEDS[name], extra=("copies",))
        parts = part if parts is None else parts.unionByName(part)
    lookup = zones.select("LocationID", F.col("Borough").alias("borough"), F.col("Zone").alias("zone"), F.lit(True).alias("known"))
    by_month = parts.hint("rebalance", "feed", "year", "month")
    named = join_both_zones(by_month, lookup, columns=("borough", "zone", "known"), how="left")
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    unknown = [F.col(i).isNotNull() & F.col(f"{side}_known").isNull() for i, side in (("PULocationID", "pickup"), ("DOLocationID", "dropoff"))]
    in_month = (pickup >= file_month_start("source_file")) & (pickup < file_month_end("source_file"))
    rules = {
        "missing_time": pickup.isNull() | dropoff.isNull(),
        "negative_duration": dropoff < pickup,
        "outside_file_month": pickup.isNotNull() & ~F.coalesce(in_month, F.lit(False)),
        "unknown_zone": unknown[0] | unknown[1],
    }
    broken = F.array_compact(F.array(*[F.when(breaks, F.lit(name)) for name, breaks in rules.items()]))
    return named.select(*COLUMNS, "source_file", "copies", broken.alias("broken"))


def build_trip_mart(feeds: dict[str, DataFrame], zones: DataFrame, root: str) -> TripMart:
    """Write the mart below ``root`` in one pass and count what became of every file's rows.

    Kept and rejected trips go to ``{root}/trips/outcome=``, then by feed, year and
    month.  Those of one month are spread over as many writers as they need.  A
    rerun replaces everything.

    A writer meets few months, so it keeps a file open for each instead of sorting
    its trips; with more than ``OPEN_FILES`` it sorts the rest.
    """
    spark = zones.sparkSession
    levels = ("outcome", "feed", "year", "month")
    trips = checked_trips(feeds, zones).withColumn("outcome", F.when(F.size("broken") == 0, "kept").otherwise("rejected"))
    writer = trips.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        writer.partitionBy(*levels).parquet(f"{root}/trips")
    written = _read_back(spark, trips, f"{root}/trips")
    kept = F.col("outcome") == "kept"
    files = written.groupBy("source_file").agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("extra_copies"), count_if(~kept).alias("rejected"), count_if(kept).alias("kept")
    )
    files.write.mode("overwrite").parquet(f"{root}/files")
    return TripMart(written.where(kept).select(*COLUMNS), written.where(~kept).select(*COLUMNS, "source_file", "broken"), spark.read.parquet(f"{root}/files"))


def _read_back(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    return spark.read.schema(df.schema).parquet(folder)


def _feed_sql(feed: str, pickup: str, dropoff: str, pu: str, do: str, distance: str, total: str) -> str:
    return f"""SELECT '{feed}' AS feed, {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime, {pu} AS PULocationID, {do} AS DOLocationID,
         {distance} AS trip_distance, {total} AS total_amount,
         strptime(regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1), '%Y-%m') AS file_month
  FROM (SELECT DISTINCT * FROM {feed}_trips)"""


def _parsed_sql(column: str) -> str:
    return f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"


TRIP_MART_SQL = f"""
WITH t AS (
  {_feed_sql("fhv", _parsed_sql("pickup_datetime"), _parsed_sql("dropOff_datetime"),
             "CAST(CAST(PUlocationID AS DECIMAL(38, 9)) AS BIGINT)", "CAST(CAST(DOlocationID AS DECIMAL(38, 9)) AS BIGINT)", "NULL", "NULL")}
  UNION ALL
  {_feed_sql("fhvhv", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "NULL", "NULL")}
  UNION ALL
  {_feed_sql("green", _parsed_sql("lpep_pickup_datetime"), _parsed_sql("lpep_dropoff_datetime"), "PULocationID", "DOLocationID", "trip_distance", "total_amount")}
  UNION ALL
  {_feed_sql("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance", "total_amount")}
)
SELECT feed, CAST(year(file_month) AS INTEGER) AS year, CAST(month(file_month) AS INTEGER) AS month, pickup_datetime, dropoff_datetime,
       PULocationID, DOLocationID, p.Borough AS pickup_borough, p.Zone AS pickup_zone, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone,
       trip_distance, total_amount
FROM t LEFT JOIN zones p ON PULocationID = p.LocationID LEFT JOIN zones d ON DOLocationID = d.LocationID
WHERE dropoff_datetime >= pickup_datetime AND pickup_datetime >= file_month AND pickup_datetime < file_month + INTERVAL 1 MONTH
  AND (PULocationID IS NULL OR p.LocationID IS NOT NULL) AND (DOLocationID IS NULL OR d.LocationID IS NOT NULL)
"""
