"""Fares that stand out from those of the same route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.feeds import FEEDS
from tripline.functions import file_month, file_year
from tripline.operators.quantiles import exact_quantiles
from tripline.plans.ingest import parse_feed_times

ROUTE = ("feed", "PULocationID", "DOLocationID")


def metered_trips(raw: DataFrame, feed: str) -> DataFrame:
    """Trips with a fare per mile: both numbers finite, no refund and some distance."""
    both = [F.col(c) for c in ("fare_amount", "trip_distance")]
    finite = [~F.isnan(c) & (F.abs(c) < float("inf")) for c in both]
    trips = parse_feed_times(raw, FEEDS[feed], strict=False).where(finite[0] & finite[1] & (both[0] >= 0) & (both[1] > 0))
    return trips.select(
        F.lit(feed).alias("feed"), file_year("source_file").alias("year"), file_month("source_file").alias("month"), "VendorID",
        F.col(FEEDS[feed].pickup).alias("pickup_datetime"), "PULocationID", "DOLocationID", "trip_distance", "fare_amount",
        (both[0] / both[1]).alias("fare_per_mile"),
    ).where(F.col("fare_per_mile") < float("inf"))


def fare_per_mile_outliers(feeds: dict[str, DataFrame], spread: float = 3.0) -> DataFrame:
    """Trips whose fare per mile lies far from the usual of their feed and zone pair, with that range.

    The usual range reaches ``spread`` times the distance between the quartiles
    beyond either quartile.  A missing zone id is an id like any other.
    """
    trips = None
    for feed, raw in feeds.items():
        part = metered_trips(raw, feed)
        trips = part if trips is None else trips.unionByName(part)
    quartiles = exact_quantiles(trips, ROUTE, "fare_per_mile", {"q1": 25, "q3": 75})
    reach = spread * (F.col("q3") - F.col("q1"))
    usual = quartiles.select(*[F.col(c).alias(f"__{c}") for c in ROUTE], (F.col("q1") - reach).alias("usual_low"), (F.col("q3") + reach).alias("usual_high"))
    same = F.lit(True)
    for c in ROUTE:
        same &= trips[c].eqNullSafe(usual[f"__{c}"])
    far = (F.col("fare_per_mile") < F.col("usual_low")) | (F.col("fare_per_mile") > F.col("usual_high"))
    return trips.join(usual, same).where(far).select(*trips.columns, "usual_low", "usual_high")


def outliers_per_month(outliers: DataFrame) -> DataFrame:
    """Listed trips per feed and month."""
    return outliers.groupBy("feed", "year", "month").agg(F.count(F.lit(1)).alias("trips"))


FARE_PER_MILE_OUTLIERS_SQL = """
WITH t AS (
  SELECT 'green' AS feed, CAST(substr(source_file, 16, 4) AS INTEGER) AS year, CAST(substr(source_file, 21, 2) AS INTEGER) AS month, VendorID,
         try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime, PULocationID, DOLocationID, trip_distance, fare_amount
  FROM green_trips
  UNION ALL
  SELECT 'yellow', CAST(substr(source_file, 17, 4) AS INTEGER), CAST(substr(source_file, 22, 2) AS INTEGER), VendorID,
         tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, fare_amount
  FROM yellow_trips
), m AS (
  SELECT *, fare_amount / trip_distance AS fare_per_mile FROM t
  WHERE isfinite(fare_amount) AND isfinite(trip_distance) AND fare_amount >= 0 AND trip_distance > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY feed, PULocationID, DOLocationID ORDER BY fare_per_mile) AS place,
         count(*) OVER (PARTITION BY feed, PULocationID, DOLocationID) AS n FROM m
), q AS (
  SELECT feed, PULocationID, DOLocationID, min(fare_per_mile) FILTER (4 * place >= n) AS q1, min(fare_per_mile) FILTER (4 * place >= 3 * n) AS q3
  FROM r GROUP BY ALL
)
SELECT m.*, q1 - 3 * (q3 - q1) AS usual_low, q3 + 3 * (q3 - q1) AS usual_high
FROM m JOIN q ON m.feed = q.feed AND m.PULocationID IS NOT DISTINCT FROM q.PULocationID AND m.DOLocationID IS NOT DISTINCT FROM q.DOLocationID
WHERE fare_per_mile < q1 - 3 * (q3 - q1) OR fare_per_mile > q3 + 3 * (q3 - q1)
"""
