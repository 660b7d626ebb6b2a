"""Exact quartiles against sorting, unusual fares against SQL, and forecasts against a plain mean."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck
from tripline.jobs import analytics
from tripline.operators.quantiles import exact_quantiles
from tripline.plans import fares
from tripline.plans.forecast import zone_demand_forecast


def test_quantiles_against_sorting(spark):
    rng = random.Random(1)
    groups = {"many": [rng.lognormvariate(1, 2) for _ in range(900)], None: [0.0, 0.0, 0.0, 5.0], "one": [2.5], "ties": [3.0] * 50 + [3.01] * 51}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "key string, v double").repartition(6)
    percents = {"low": 1, "q1": 25, "q3": 75, "top": 100}
    found = {r["key"]: [r[name] for name in percents] for r in exact_quantiles(df, ["key"], "v", percents).collect()}
    assert found == {k: [sorted(vs)[math.ceil(p * len(vs) / 100) - 1] for p in percents.values()] for k, vs in groups.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_unusual_fares_match_sql(spark, scale):
    data_dir = f"{data_root()}/{scale}"
    assert_same_rows(analytics.fare_per_mile_outliers(spark, data_dir), duck(data_dir), fares.FARE_PER_MILE_OUTLIERS_SQL)


def squared_error(found):
    return found.agg(F.sum((F.col("trips") - F.col("forecast")) ** 2)).first()[0]


def plain_error(spark, data_dir):
    """Squared error of each zone's mean for the hour of the day."""
    return duck(data_dir).sql("""
        WITH t AS (SELECT PULocationID AS z, date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS n FROM yellow_trips GROUP BY ALL),
        m AS (SELECT z, hour(h) AS o, sum(n) / 304 AS m FROM t WHERE h >= '2019-01-01' AND h < '2019-11-01' GROUP BY ALL),
        g AS (SELECT DISTINCT LocationID AS z, unnest(generate_series(TIMESTAMP '2019-11-01', TIMESTAMP '2019-12-31 23:00:00', INTERVAL 1 HOUR)) AS h FROM zones)
        SELECT sum((coalesce(n, 0) - coalesce(m, 0)) ** 2) FROM g LEFT JOIN t USING (z, h) LEFT JOIN m ON m.z = g.z AND m.o = hour(g.h)
    """).fetchall()[0][0]


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_forecast_covers_every_hour_and_is_no_worse_than_a_mean(spark, scale):
    data_dir = f"{data_root()}/{scale}"
    found = analytics.zone_demand_forecast(spark, data_dir).cache()
    zones = spark.read.parquet(f"{data_dir}/zones.parquet").where("LocationID IS NOT NULL").select("LocationID").distinct().count()
    assert found.count() == found.select("PULocationID", "pickup_hour").distinct().count() == 1464 * zones
    assert found.where("forecast >= 0 AND forecast < 1e9").count() == found.count()
    assert squared_error(found) <= 1.005 * plain_error(spark, data_dir)


def test_weekdays_and_later_trips(spark):
    """Made-up trips: three times as many on Saturdays; later trips must not change the forecast."""
    start = datetime(2019, 1, 1)
    days = [start + timedelta(days=d) for d in range(365)]
    rows = [(1, day + timedelta(hours=9, minutes=m)) for day in days for m in range(45 if day.isoweekday() == 6 else 15)]
    schema = "PULocationID long, tpep_pickup_datetime timestamp_ntz"
    zones = spark.createDataFrame([(1,), (2,)], "LocationID long")
    found = zone_demand_forecast(spark.createDataFrame(rows, schema), zones).cache()
    at_nine = {r["pickup_hour"].isoweekday(): r["forecast"] for r in found.where("PULocationID = 1 AND hour(pickup_hour) = 9").collect()}
    assert at_nine[6] > 2 * at_nine[2]
    assert {r[0] for r in found.where("PULocationID = 2 OR hour(pickup_hour) != 9").select("forecast").collect()} == {0.0}
    before = spark.createDataFrame([r for r in rows if r[1] < datetime(2019, 11, 1)], schema)
    again = zone_demand_forecast(before, zones)
    assert again.drop("trips").exceptAll(found.drop("trips")).count() == 0
