"""Questions asked of green (street-hail) trips: ranges, daily maxima, tips and zone labels.

Green times arrive as text; each plan parses only the time columns it uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions import parse_timestamp, to_day, zone_label
from tripline.operators.aggregates import count_rows
from tripline.operators.filters import on_days, text_time_range
from tripline.operators.joins import join_both_zones

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


def trips_within_range(green: DataFrame, lo: str = "20190115", hi: str = "20190116") -> DataFrame:
    """Trips that both start and end in the closed range ``[lo, hi]`` (bare dates are midnights)."""
    return count_rows(green.where(text_time_range(PICKUP, lo, hi) & text_time_range(DROPOFF, lo, hi)))


TRIPS_WITHIN_RANGE_SQL = """
SELECT count(*) AS trips
FROM green_trips
WHERE try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')
        BETWEEN TIMESTAMP '2019-01-15 00:00:00' AND TIMESTAMP '2019-01-16 00:00:00'
  AND try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S')
        BETWEEN TIMESTAMP '2019-01-15 00:00:00' AND TIMESTAMP '2019-01-16 00:00:00'
"""

DEFAULT_DISTANCE_DAYS = ("2019-01-18", "2019-01-28", "2019-01-15", "2019-01-10")


def max_distance_by_day(green: DataFrame, days: Sequence[str] = DEFAULT_DISTANCE_DAYS) -> DataFrame:
    """Longest ``trip_distance`` on each listed pickup day that has trips."""
    day = to_day(parse_timestamp(PICKUP, strict=False))
    return (
        green.where(on_days(PICKUP, days))
        .select(day.alias("pickup_day"), "trip_distance")
        .groupBy("pickup_day")
        .agg(F.max("trip_distance").alias("max_trip_distance"))
    )


MAX_DISTANCE_BY_DAY_SQL = """
SELECT CAST(try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_day,
       max(trip_distance) AS max_trip_distance
FROM green_trips
WHERE CAST(try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE)
      IN (DATE '2019-01-18', DATE '2019-01-28', DATE '2019-01-15', DATE '2019-01-10')
GROUP BY 1
"""


def trips_by_passenger_count(green: DataFrame, days: Sequence[str] = ("2019-01-01",)) -> DataFrame:
    """Trips per pickup day and ``passenger_count`` on the listed days; NULL is its own group."""
    day = to_day(parse_timestamp(PICKUP, strict=False))
    return (
        green.where(on_days(PICKUP, days))
        .select(day.alias("pickup_day"), "passenger_count")
        .groupBy("pickup_day", "passenger_count")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


TRIPS_BY_PASSENGER_COUNT_SQL = """
SELECT CAST(try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_day,
       passenger_count, count(*) AS trips
FROM green_trips
WHERE CAST(try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) IN (DATE '2019-01-01')
GROUP BY 1, 2
"""


def top_tip_routes(
    green: DataFrame, zones: DataFrame, pickup_zone: str = "Quarry Terrace", k: int = 100
) -> DataFrame:
    """From one pickup zone name, the largest tip per (pickup, dropoff) zone-name pair, top ``k``.

    Groups are zone names, so ids sharing a name form one group.  Largest tip
    first with NULL first, ties by dropoff zone name (NULL first).
    """
    joined = join_both_zones(green.select("PULocationID", "DOLocationID", "tip_amount"), zones,
                             columns=("Zone",))
    grouped = (
        joined.where(F.col("pickup_Zone") == F.lit(pickup_zone))
        .groupBy(F.col("pickup_Zone").alias("pickup_zone"), F.col("dropoff_Zone").alias("dropoff_zone"))
        .agg(F.max("tip_amount").alias("tip_amount"))
    )
    return grouped.orderBy(
        F.col("tip_amount").desc_nulls_first(), F.col("dropoff_zone").asc_nulls_first()
    ).limit(k)


TOP_TIP_ROUTES_SQL = """
SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, max(t.tip_amount) AS tip_amount
FROM green_trips t
JOIN zones pz ON t.PULocationID = pz.LocationID
JOIN zones dz ON t.DOLocationID = dz.LocationID
WHERE pz.Zone = 'Quarry Terrace'
GROUP BY 1, 2
ORDER BY tip_amount DESC NULLS FIRST, dropoff_zone ASC NULLS FIRST
LIMIT 100
"""


def labelled_trips(green: DataFrame, zones: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` trips whose both zone ids are in the lookup, with parsed times, total and labels."""
    joined = join_both_zones(green, zones, columns=("Borough", "Zone"))
    return joined.select(
        parse_timestamp(PICKUP, strict=False).alias(PICKUP),
        parse_timestamp(DROPOFF, strict=False).alias(DROPOFF),
        "total_amount",
        zone_label("pickup_Borough", "pickup_Zone").alias("pickup_loc"),
        zone_label("dropoff_Borough", "dropoff_Zone").alias("dropoff_loc"),
    ).limit(n)


def max_tip_by_pickup_zone(green: DataFrame) -> DataFrame:
    """Trips, largest and smallest tip per pickup zone id; NULL id is a group, NULL tips ignored."""
    return green.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.max("tip_amount").alias("max_tip"),
        F.min("tip_amount").alias("min_tip"),
    )


MAX_TIP_BY_PICKUP_ZONE_SQL = """
SELECT PULocationID, count(*) AS trips, max(tip_amount) AS max_tip, min(tip_amount) AS min_tip
FROM green_trips GROUP BY 1
"""


def trips_by_borough_pair(green: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (pickup borough, dropoff borough) text pair; both ids must be in the lookup.

    The lookup is broadcast, so trips are joined where they are read and only
    per-task partial counts per borough pair are shuffled.
    """
    joined = join_both_zones(green.select("PULocationID", "DOLocationID"), zones, columns=("Borough",))
    return joined.groupBy(
        F.col("pickup_Borough").alias("pickup_borough"),
        F.col("dropoff_Borough").alias("dropoff_borough"),
    ).agg(F.count(F.lit(1)).alias("trips"))


TRIPS_BY_BOROUGH_PAIR_SQL = """
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, count(*) AS trips
FROM green_trips t
JOIN zones pz ON t.PULocationID = pz.LocationID
JOIN zones dz ON t.DOLocationID = dz.LocationID
GROUP BY 1, 2
"""
