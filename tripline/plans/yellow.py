"""Questions asked of yellow trips: time ranges, missing passenger counts,
per-zone daily pickups and duration quantiles.  Yellow times are already typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripline.feeds import YELLOW_COLUMNS
from tripline.functions import duration_seconds, file_month_end, file_month_start, is_missing, to_day
from tripline.operators.aggregates import count_if, observed
from tripline.operators.filters import closed_range, open_range
from tripline.operators.joins import join_zone, zone_membership
from tripline.plans.ingest import with_file_month

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def earliest_trips(yellow: DataFrame, lo: str = "20190115", hi: str = "20190116", k: int = 100) -> DataFrame:
    """The ``k`` earliest pickups strictly inside ``(lo, hi)``, all columns.

    Ties on the pickup time are broken by the remaining columns in table
    order, ascending with NULL first, so the answer is repeatable.  Runs as a
    per-task top-k and a merge, never a full sort.
    """
    order = [F.col(PICKUP).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in yellow.columns if c != PICKUP
    ]
    return yellow.where(open_range(PICKUP, lo, hi)).orderBy(*order).limit(k)


EARLIEST_TRIPS_SQL = """
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime > TIMESTAMP '2019-01-15 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2019-01-16 00:00:00'
ORDER BY tpep_pickup_datetime ASC NULLS FIRST, VendorID ASC NULLS FIRST,
         tpep_dropoff_datetime ASC NULLS FIRST, passenger_count ASC NULLS FIRST,
         trip_distance ASC NULLS FIRST, RatecodeID ASC NULLS FIRST,
         store_and_fwd_flag ASC NULLS FIRST, PULocationID ASC NULLS FIRST,
         DOLocationID ASC NULLS FIRST, payment_type ASC NULLS FIRST,
         fare_amount ASC NULLS FIRST, extra ASC NULLS FIRST, mta_tax ASC NULLS FIRST,
         tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST,
         improvement_surcharge ASC NULLS FIRST, total_amount ASC NULLS FIRST,
         congestion_surcharge ASC NULLS FIRST, airport_fee ASC NULLS FIRST,
         source_file ASC NULLS FIRST
LIMIT 100
"""


def trips_in_range(yellow: DataFrame, lo: str = "2019-01-15", hi: str = "2019-01-16", n: int = 100) -> DataFrame:
    """Any ``n`` trips picked up in the closed range ``[lo, hi]``, all columns."""
    return yellow.where(closed_range(PICKUP, lo, hi)).limit(n)


def pickup_time_bounds(yellow: DataFrame, lo: str = "2019-01-15", hi: str = "2019-01-16") -> DataFrame:
    """First and last pickup in the closed range; one row of NULLs when none qualifies."""
    return yellow.where(closed_range(PICKUP, lo, hi)).agg(
        F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup")
    )


PICKUP_TIME_BOUNDS_SQL = """
SELECT min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM yellow_trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2019-01-15 00:00:00' AND TIMESTAMP '2019-01-16 00:00:00'
"""


def missing_passenger_counts(yellow: DataFrame) -> DataFrame:
    """Per file: missing (NULL or NaN) and zero passenger counts before and after a zero fill."""
    filled = F.when(is_missing("passenger_count"), F.lit(0.0)).otherwise(F.col("passenger_count"))
    return yellow.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(is_missing("passenger_count")).alias("missing_before"),
        count_if(F.col("passenger_count") == F.lit(0.0)).alias("zero_before"),
        count_if(is_missing(filled)).alias("missing_after"),
        count_if(filled == F.lit(0.0)).alias("zero_after"),
    )


MISSING_PASSENGER_COUNTS_SQL = """
SELECT source_file, count(*) AS rows,
       CAST(count_if(passenger_count IS NULL OR isnan(passenger_count)) AS BIGINT) AS missing_before,
       CAST(count_if(passenger_count = 0) AS BIGINT) AS zero_before,
       CAST(0 AS BIGINT) AS missing_after,
       CAST(count_if(passenger_count IS NULL OR isnan(passenger_count) OR passenger_count = 0) AS BIGINT)
         AS zero_after
FROM yellow_trips GROUP BY 1
"""


def zone_day_pickups(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, total and largest distance per (pickup day, pickup zone id), with the zone name.

    Trips are aggregated first and the lookup is joined to the (much smaller)
    aggregate; an id missing from the lookup keeps a NULL name.
    """
    per_zone_day = yellow.groupBy(
        to_day(PICKUP).alias("pickup_day"), F.col("PULocationID")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("total_distance"),
        F.max("trip_distance").alias("max_distance"),
    )
    named = join_zone(per_zone_day, zones, "PULocationID", {"Zone": "Zone"}, how="left")
    return named.select("pickup_day", "PULocationID", "Zone", "trips", "total_distance", "max_distance")


ZONE_DAY_PICKUPS_SQL = """
SELECT a.pickup_day, a.PULocationID, z.Zone, a.trips, a.total_distance, a.max_distance
FROM (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, PULocationID,
             count(*) AS trips, sum(trip_distance) AS total_distance, max(trip_distance) AS max_distance
      FROM yellow_trips GROUP BY 1, 2) a
LEFT JOIN zones z ON a.PULocationID = z.LocationID
"""


def duration_quantiles_by_borough(
    yellow: DataFrame, zones: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of trip duration (seconds) per pickup borough.

    ``percentile_approx`` keeps a mergeable sketch per group, built in each
    task and merged after the shuffle, so a borough holding most trips is
    never gathered in one place.  Its rank error is at most ``1/accuracy`` of
    the borough's trips.
    """
    with_duration = yellow.select(
        "PULocationID", duration_seconds(PICKUP, DROPOFF).alias("duration")
    )
    joined = join_zone(with_duration, zones, "PULocationID", {"Borough": "Borough"})
    return joined.groupBy("Borough").agg(
        F.count("duration").alias("trips"),
        F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "Borough",
        "trips",
        F.col("q")[0].cast("double").alias("p50_seconds"),
        F.col("q")[1].cast("double").alias("p90_seconds"),
    )


QUARANTINE_REASONS = ("missing_time", "negative_duration", "outside_file_month", "unknown_zone")


def quarantine_reason(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reason``: the first validity rule a yellow trip breaks, or NULL for a clean trip.

    Rules in order: a time is missing; dropoff before pickup; pickup outside
    the year and month named by the file; a non-NULL zone id not in the lookup.
    """
    checked = zone_membership(df, zones, "PULocationID", "__pu_known")
    checked = zone_membership(checked, zones, "DOLocationID", "__do_known")
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    start, end = file_month_start("source_file"), file_month_end("source_file")
    unknown = (F.col("PULocationID").isNotNull() & ~F.col("__pu_known")) | (
        F.col("DOLocationID").isNotNull() & ~F.col("__do_known")
    )
    reason = (
        F.when(pickup.isNull() | dropoff.isNull(), F.lit("missing_time"))
        .when(dropoff < pickup, F.lit("negative_duration"))
        .when((pickup < start) | (pickup >= end), F.lit("outside_file_month"))
        .when(unknown, F.lit("unknown_zone"))
    )
    return checked.withColumn("reason", reason).drop("__pu_known", "__do_known")


QUARANTINE_SQL = """
SELECT * FROM (
  SELECT y.*,
    CASE
      WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
      WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration'
      WHEN tpep_pickup_datetime < make_timestamp(CAST(substr(source_file, 17, 4) AS BIGINT),
                                                 CAST(substr(source_file, 22, 2) AS BIGINT), 1, 0, 0, 0)
        OR tpep_pickup_datetime >= make_timestamp(CAST(substr(source_file, 17, 4) AS BIGINT),
                                                  CAST(substr(source_file, 22, 2) AS BIGINT), 1, 0, 0, 0)
                                   + INTERVAL 1 MONTH THEN 'outside_file_month'
      WHEN (PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM zones))
        OR (DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM zones))
        THEN 'unknown_zone'
    END AS reason
  FROM yellow_trips y) WHERE reason IS NOT NULL
"""

YELLOW_TABLE_COLUMNS = YELLOW_COLUMNS + ("source_file",)


def split_quarantine(yellow: DataFrame, zones: DataFrame, root: str) -> dict[str, int]:
    """Check every yellow trip once and write it to ``{root}/outcome=clean`` or ``{root}/outcome=quarantine``.

    One scan and one write: rows are partitioned by outcome, file year and
    file month, so the clean lake and the quarantine (which keeps the
    ``reason`` column) are two folders of the same write, and a month can be
    re-checked and replaced on its own.  Returns the number of quarantined
    rows per reason, gathered during the write.
    """
    flagged = with_file_month(quarantine_reason(yellow, zones)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    observation = Observation()
    watched = flagged.observe(
        observation, *[count_if(F.col("reason") == r).alias(r) for r in QUARANTINE_REASONS]
    )
    (
        watched.hint("rebalance", "outcome", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("outcome", "year", "month")
        .parquet(root)
    )
    return observed(observation, QUARANTINE_REASONS)


def zone_pair_duration_percentiles(yellow: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th percentile trip duration per (pickup, dropoff) zone id pair.

    A route-time estimate for every pair with trips; NULL ids are groups and
    trips with no duration are left out.  Sketches are built per task and
    merged after the shuffle, with a rank error of at most ``1/accuracy`` of
    the pair's trips.
    """
    rows = yellow.select(
        "PULocationID", "DOLocationID", duration_seconds(PICKUP, DROPOFF).alias("duration")
    ).where(F.col("duration").isNotNull())
    return rows.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "PULocationID",
        "DOLocationID",
        "trips",
        F.col("q")[0].cast("double").alias("p50_seconds"),
        F.col("q")[1].cast("double").alias("p90_seconds"),
    )
