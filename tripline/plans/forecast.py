"""Pickups to expect for each zone and hour, learned from the months before."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pickups' worth of trust in a plain week: weekdays only shift a forecast once many more were seen.
WEEKDAY_PRIOR = 500.0


def _midnight(day: str) -> datetime:
    return datetime.strptime(day, "%Y-%m-%d")


def hourly_grid(zones: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """``PULocationID`` and ``pickup_hour``: every hour from ``start`` to before ``end``, for each zone."""
    hours = F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(end - timedelta(hours=1)).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))
    ids = zones.select(F.col("LocationID").cast("long").alias("PULocationID")).where("PULocationID IS NOT NULL").distinct()
    return ids.select("PULocationID", F.explode(hours).alias("pickup_hour"))


def zone_demand_forecast(yellow: DataFrame, zones: DataFrame, train_from: str = "2019-01-01", split: str = "2019-11-01", until: str = "2020-01-01") -> DataFrame:
    """Yellow pickups of each zone and hour from ``split`` to before ``until``, beside a forecast from the days before ``split``.

    The forecast is the zone's mean for that hour of the day, days without trips
    included, times how busy that hour is on that weekday in the whole city.
    City-wide figures hold enough trips to be trusted; a single zone's weekdays don't.
    """
    start, middle, end = map(_midnight, (train_from, split, until))
    days = (middle - start).days
    weekday_days = {d: sum((start + timedelta(days=k)).isoweekday() == d for k in range(days)) for d in range(1, 8)}
    pickups = yellow.select("PULocationID", F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_hour"))
    hourly = pickups.where(F.col("pickup_hour").between(start, end - timedelta(hours=1))).groupBy("PULocationID", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))
    hour, weekday = F.hour("pickup_hour").alias("hour"), (F.weekday("pickup_hour") + 1).alias("weekday")
    # Trips to or from places that no zone names say nothing about the zones.
    known = hourly.join(zones.select(F.col("LocationID").alias("PULocationID")).distinct(), "PULocationID", "left_semi").where(F.col("pickup_hour") < F.lit(middle).cast("timestamp_ntz"))
    by_zone = known.groupBy("PULocationID", hour).agg((F.sum("trips") / days).alias("mean"))
    # One row for each hour of the week.
    by_hour = known.groupBy(hour).agg((F.sum("trips") / days).alias("a_day"))
    share = F.element_at(F.create_map(*[F.lit(x) for pair in weekday_days.items() for x in pair]), F.col("weekday"))
    expected = F.col("a_day") * share
    by_weekday = known.groupBy(hour, weekday).agg(F.sum("trips").alias("seen")).join(by_hour, "hour")
    by_weekday = by_weekday.select("hour", "weekday", ((F.col("seen") + WEEKDAY_PRIOR) / (expected + WEEKDAY_PRIOR)).alias("factor"))
    grid = hourly_grid(zones, middle, end).select("PULocationID", "pickup_hour", hour, weekday)
    found = grid.join(hourly, ["PULocationID", "pickup_hour"], "left").join(by_zone, ["PULocationID", "hour"], "left").join(by_weekday, ["hour", "weekday"], "left")
    forecast = F.coalesce(F.col("mean") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return found.select("PULocationID", "pickup_hour", F.coalesce("trips", F.lit(0)).alias("trips"), forecast.alias("forecast"))
