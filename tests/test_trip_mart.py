"""The reporting table of all feeds, and what became of every row that was read."""

from __future__ import annotations

import pytest

from tests.conftest import TABLES, assert_same_rows, data_root, duck
from tripline.jobs import pipelines
from tripline.plans import trip_mart
from tripline.session import configure


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_trips_match_sql(spark, scale):
    data_dir = f"{data_root()}/{scale}"
    assert_same_rows(pipelines.trip_mart_all_feeds(spark, data_dir), duck(data_dir), trip_mart.TRIP_MART_SQL)


def test_every_row_is_accounted_for_and_a_rerun_replaces(spark, scratch_dir):
    configure(spark)
    data_dir = f"{data_root()}/odd"
    tables = {t.split("_")[0]: spark.read.parquet(f"{data_dir}/{t}.parquet") for t in TABLES if t != "zones"}
    zones = spark.read.parquet(f"{data_dir}/zones.parquet")
    trip_mart.build_trip_mart(tables, zones, scratch_dir)
    del tables["fhv"]
    mart = trip_mart.build_trip_mart(tables, zones, scratch_dir)
    files = {r["source_file"]: r for r in mart.files.collect()}
    rows = {r["source_file"]: r["count"] for t in tables.values() for r in t.groupBy("source_file").count().collect()}
    assert {name: r["rows"] for name, r in files.items()} == rows
    assert all(r["rows"] == r["extra_copies"] + r["rejected"] + r["kept"] for r in files.values())
    assert sum(r["kept"] for r in files.values()) == mart.trips.count()
    assert sum(r["rejected"] for r in files.values()) == mart.rejected.count() > 0
    assert mart.rejected.where("size(broken) = 0").count() == 0


def test_a_trip_can_break_several_rules(spark):
    rows = [("B1", "2019-01-05 10:00:00", "2018-01-05 09:00:00", "999.0", "1", "fhv_tripdata_2019-02.csv.gz"), ("B1", None, "2019-02-01 00:00:00", None, None, "fhv_tripdata_2019-02.csv.gz")]
    fhv = spark.createDataFrame(rows, "dispatching_base_num string, pickup_datetime string, dropOff_datetime string, PUlocationID string, DOlocationID string, source_file string")
    zones = spark.createDataFrame([(1, "A", None)], "LocationID long, Borough string, Zone string")
    found = trip_mart.checked_trips({"fhv": fhv}, zones).collect()
    assert sorted(r["broken"] for r in found) == [["missing_time"], ["negative_duration", "outside_file_month", "unknown_zone"]]


FHV = "dispatching_base_num string, pickup_datetime string, dropOff_datetime string, PUlocationID string, DOlocationID string, source_file string"


def test_trips_are_gathered_by_month_before_they_get_zone_names(spark):
    zones = spark.createDataFrame([(1, "A", "B")], "LocationID long, Borough string, Zone string")
    plan = trip_mart.checked_trips({"fhv": spark.createDataFrame([], FHV)}, zones)._jdf.queryExecution().analyzed().toString()
    assert plan.rindex("Join LeftOuter") < plan.index("RebalancePartitions")


def test_many_months_missing_values_and_repeats_in_one_writer(spark, scratch_dir):
    """More months than files that a writer keeps open, and a file without a month in its name."""
    configure(spark)
    months = [f"{year}-{month:02d}" for year in (2018, 2019) for month in range(1, 13)]
    rows = [("B1", f"{m}-05 10:00:00", f"{m}-05 11:00:00", zone, "1.0", f"fhv_tripdata_{m}.csv.gz") for m in months for zone in ("1", None, "9")]
    rows += [(None, None, None, None, None, "fhv_tripdata_2019-01.csv.gz"), ("B1", "2019-01-05 10:00:00", "2019-01-05 11:00:00", "1", "1", "other.csv")]
    zones = spark.createDataFrame([(1, "A", None)], "LocationID long, Borough string, Zone string")
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    mart = trip_mart.build_trip_mart({"fhv": spark.createDataFrame(rows + rows, FHV).coalesce(1)}, zones, scratch_dir)
    assert spark.conf.get(key) == before
    kept = [(r["year"], r["month"], r["PULocationID"], r["pickup_borough"], r["dropoff_borough"]) for r in mart.trips.collect()]
    assert sorted(kept, key=str) == sorted(((int(m[:4]), int(m[5:]), *pickup, "A") for m in months for pickup in ((1, "A"), (None, None))), key=str)
    rejected = sorted((r["source_file"], *r["broken"]) for r in mart.rejected.collect())
    unknown = [(f"fhv_tripdata_{m}.csv.gz", "unknown_zone") for m in months]
    assert rejected == sorted([*unknown, ("fhv_tripdata_2019-01.csv.gz", "missing_time"), ("other.csv", "outside_file_month")])
    assert all(r["rows"] == 2 * r["extra_copies"] == 2 * (r["rejected"] + r["kept"]) for r in mart.files.collect())
