"""Questions asked of high-volume for-hire trips: range counts, the longest
trip, duration histograms and the busiest pickup zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import duration_seconds, whole_hours
from tripline.operators.filters import closed_range
from tripline.operators.joins import join_zone
from tripline.sources.files import csv_scan_inferred, parquet_scan


def pickups_in_range(trips: DataFrame, lo: str = "2021-06-15", hi: str = "2021-06-16") -> DataFrame:
    """Pickups in the closed range ``[lo, hi]`` as ``num_of_trips``; both midnights count."""
    return trips.where(closed_range("pickup_datetime", lo, hi)).agg(
        F.count(F.lit(1)).alias("num_of_trips")
    )


PICKUPS_IN_RANGE_SQL = """
SELECT count(*) AS num_of_trips FROM fhvhv_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2021-06-15 00:00:00' AND TIMESTAMP '2021-06-16 00:00:00'
"""

# Whole-second duration as the difference of each time floored to its second.
_DUCK_DURATION = (
    "(epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000)"
)


def longest_trip(trips: DataFrame) -> DataFrame:
    """Largest duration in whole seconds and in whole hours (truncated), both ``int``."""
    longest = trips.agg(F.max(duration_seconds("pickup_datetime", "dropoff_datetime")).alias("s"))
    return longest.select(
        F.col("s").cast("int").alias("longest_trip_in_secs"),
        whole_hours("s").cast("int").alias("longest_trip_in_hours"),
    )


LONGEST_TRIP_SQL = f"""
SELECT CAST(max({_DUCK_DURATION}) AS INTEGER) AS longest_trip_in_secs,
       CAST(trunc(max({_DUCK_DURATION}) / 3600) AS INTEGER) AS longest_trip_in_hours
FROM fhvhv_trips
"""


def trip_duration_hours(trips: DataFrame) -> DataFrame:
    """Histogram of trips by duration in whole hours (truncated toward zero); NULL is a bucket."""
    hours = whole_hours(duration_seconds("pickup_datetime", "dropoff_datetime"))
    return trips.groupBy(hours.alias("hours")).agg(F.count(F.lit(1)).alias("trips"))


TRIP_DURATION_HOURS_SQL = f"""
SELECT CAST(trunc({_DUCK_DURATION} / 3600) AS BIGINT) AS hours, count(*) AS trips
FROM fhvhv_trips GROUP BY 1
"""


def busiest_pickup_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone id with its name, busiest first, ties by id.

    Grouped by id, so two ids sharing a name stay two rows; trips whose id is
    NULL or not in the lookup drop out.
    """
    joined = join_zone(trips.select("PULocationID"), zones, "PULocationID", {"Zone": "Zone"})
    counted = joined.groupBy("PULocationID", "Zone").agg(F.count(F.lit(1)).alias("trips"))
    return counted.orderBy(F.col("trips").desc(), F.col("PULocationID").asc())


BUSIEST_PICKUP_ZONES_SQL = """
SELECT t.PULocationID, z.Zone, count(*) AS trips
FROM fhvhv_trips t JOIN zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
ORDER BY trips DESC, t.PULocationID ASC
"""

# The same question in Spark SQL over two session views, as an analyst would write it.
BUSIEST_PICKUP_ZONES_SPARK_SQL = """
SELECT t.PULocationID, z.Zone, count(1) AS trips
FROM {trips} t JOIN {zones} z ON t.PULocationID = z.LocationID
GROUP BY t.PULocationID, z.Zone
ORDER BY trips DESC, t.PULocationID ASC
"""


def busiest_pickup_zones_sql(
    spark: SparkSession, trips: DataFrame, zones: DataFrame,
    trips_view: str = "hv_trips", zones_view: str = "zone_lookup",
) -> DataFrame:
    """Register trips and zones as session views and answer :func:`busiest_pickup_zones` in SQL.

    The lookup is cast to the trips' id type so that a lookup read from CSV
    (where ids are detected as ``int``) joins the same way.
    """
    trips.createOrReplaceTempView(trips_view)
    zones.select(F.col("LocationID").cast("long").alias("LocationID"), "Zone").createOrReplaceTempView(
        zones_view
    )
    return spark.sql(BUSIEST_PICKUP_ZONES_SPARK_SQL.format(trips=trips_view, zones=zones_view))


def busiest_pickup_zones_from_files(spark: SparkSession, trips_uri: str, zones_csv_uri: str) -> DataFrame:
    """:func:`busiest_pickup_zones_sql` over trips stored as Parquet and a zone lookup CSV with a header."""
    return busiest_pickup_zones_sql(spark, parquet_scan(spark, trips_uri), csv_scan_inferred(spark, zones_csv_uri))
