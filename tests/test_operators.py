"""Filters, lookups, aggregates and top-k on small rows built here."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tripline.operators.aggregates import table_profile
from tripline.operators.filters import closed_range, on_days, open_range
from tripline.operators.joins import join_both_zones, join_zone
from tripline.plans.green import top_tip_routes


def zones(spark):
    return spark.createDataFrame(
        [(1, "A", "Alpha", "Core"), (2, "B", "Beta", "Airports"), (3, "B", "Beta", None), (4, "C", None, None)],
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )


def test_join_zone_drops_null_and_unknown_ids(spark):
    trips = spark.createDataFrame([(1,), (None,), (99,), (4,)], "PULocationID bigint")
    out = join_zone(trips, zones(spark), "PULocationID")
    assert sorted(r["PULocationID"] for r in out.collect()) == [1, 4]
    left = join_zone(trips, zones(spark), "PULocationID", how="left")
    assert left.count() == 4


def test_join_both_zones_requires_both(spark):
    trips = spark.createDataFrame([(1, 2), (1, None), (3, 99)], "PULocationID bigint, DOLocationID bigint")
    out = join_both_zones(trips, zones(spark))
    assert [(r["pickup_Zone"], r["dropoff_Zone"]) for r in out.collect()] == [("Alpha", "Beta")]


def test_top_tip_routes_groups_by_name_and_puts_null_first(spark):
    # Ids 2 and 3 share the name Beta; id 4 has no name; made-up trips.
    trips = spark.createDataFrame(
        [(1, 2, 1.0), (1, 3, 5.0), (1, 4, None), (1, 1, 2.0), (2, 1, 9.0)],
        "PULocationID bigint, DOLocationID bigint, tip_amount double",
    )
    rows = [tuple(r) for r in top_tip_routes(trips, zones(spark), "Alpha", 10).collect()]
    assert rows == [("Alpha", None, None), ("Alpha", "Beta", 5.0), ("Alpha", "Alpha", 2.0)]


def test_table_profile(spark):
    df = spark.createDataFrame([(1, "x", datetime(2020, 1, 1))] * 3, "a bigint, b string, c timestamp_ntz")
    rows = [tuple(r) for r in table_profile(df).collect()]
    assert rows == [(1, "a", "bigint", 3), (2, "b", "string", 3), (3, "c", "timestamp_ntz", 3)]


def test_time_ranges_and_days(spark):
    """A closing midnight counts in a closed range only."""
    times = spark.createDataFrame([(datetime(2019, 3, 1),), (datetime(2019, 3, 31),), (datetime(2019, 3, 31, 0, 0, 1),), (None,)], "t timestamp_ntz")
    assert times.where(closed_range("t", "2019-03-01", "2019-03-31")).count() == 2
    assert times.where(open_range("t", "20190301", "2019-03-31 00:00:01")).count() == 1
    text = times.select(F.col("t").cast("string").alias("t")).union(spark.createDataFrame([("2019-03-01 late",)], "t string"))
    assert text.where(on_days("t", ["2019-03-01", "20190302"])).count() == 1
