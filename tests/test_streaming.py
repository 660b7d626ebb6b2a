"""Streaming jobs over monthly files landed by the test: restarts, grouping and header checks."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import data_root, normalise
from tripline.feeds import FHV_COLUMNS
from tripline.session import configure
from tripline.sinks.files import csv_writer
from tripline.streaming import counts, jobs


def land(df, landing, file_format):
    """Write rows as monthly files under ``landing/source_file=<name>/``."""
    writer = csv_writer(df, "gzip") if file_format == "csv" else df.write
    writer.mode("append").partitionBy("source_file").format(file_format).save(landing)


def month_filter(df, months):
    return df.where(F.regexp_extract("source_file", r"-(\d{2})\.", 1).cast("int").isin(list(months)))


@pytest.fixture
def sf():
    return os.path.join(data_root(), "sf0.001")


def test_pickup_day_counts_survive_restart(spark, scratch_dir, sf):
    configure(spark)
    trips = spark.read.parquet(f"{sf}/fhvhv_trips.parquet")
    schema = jobs.landing_schema(trips.schema)
    landing, sink, ck = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ck"
    land(month_filter(trips, [7, 1, 2]), landing, "parquet")
    jobs.pickup_day_counts(spark, landing, sink, ck, schema, max_files_per_trigger=2)
    land(month_filter(trips, [3, 4, 5, 6, 8, 9, 10, 11, 12]), landing, "parquet")
    got = jobs.pickup_day_counts(spark, landing, sink, ck, schema, max_files_per_trigger=5)
    # Running again with nothing new changes nothing.
    again = jobs.pickup_day_counts(spark, landing, sink, ck, schema)
    batch = trips.groupBy(F.to_date("pickup_datetime").alias("pickup_day")).agg(F.count(F.lit(1)).alias("trips"))
    assert normalise(got.collect()) == normalise(batch.collect()) == normalise(again.collect())


def test_counts_are_read_from_the_newest_snapshot(spark, scratch_dir, monkeypatch):
    """Made-up changes of ten batches; a snapshot follows every fourth."""
    monkeypatch.setattr(counts, "SNAPSHOT_EVERY", 4)
    sink = f"{scratch_dir}/sink"
    write = counts.write_changes(sink)
    expected = {}
    for batch in range(10):
        changed = {"every": batch + 1, None: 100 + batch, f"only {batch}": 7}
        write(spark.createDataFrame(list(changed.items()), "base string, trips long"), batch)
        expected |= changed
        if batch == 7:  # a batch that is tried again changes nothing
            write(spark.createDataFrame(list(changed.items()), "base string, trips long"), batch)
    found = counts.current_counts(spark, sink, ["base"])
    assert {r["base"]: r["trips"] for r in found.collect()} == expected
    assert found.count() == len(expected)
    # Only the newest snapshot and the batches after it are read.
    for batch in (0, 5):
        write(spark.createDataFrame([("never read", -1)], "base string, trips long"), batch)
    assert {r["base"]: r["trips"] for r in counts.current_counts(spark, sink, ["base"]).collect()} == expected


def test_base_month_counts_any_grouping(spark, scratch_dir, sf):
    configure(spark)
    fhv = spark.read.parquet(f"{sf}/fhv_trips.parquet")
    landing = f"{scratch_dir}/landing"
    land(fhv, landing, "csv")
    got = jobs.base_month_counts(spark, landing, f"{scratch_dir}/sink", f"{scratch_dir}/ck", max_files_per_trigger=1)
    batch = fhv.groupBy(
        F.upper(F.trim("dispatching_base_num")).alias("dispatching_base_num"),
        F.regexp_extract("source_file", r"-(\d{2})\.", 1).cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    assert normalise(got.collect()) == normalise(batch.collect())


def test_zone_hour_windows(spark, scratch_dir, sf):
    configure(spark)
    yellow = spark.read.parquet(f"{sf}/yellow_trips.parquet")
    landing = f"{scratch_dir}/landing"
    land(yellow, landing, "parquet")
    got = jobs.zone_hour_windows(spark, landing, f"{scratch_dir}/sink", f"{scratch_dir}/ck",
                                 jobs.landing_schema(yellow.schema), max_files_per_trigger=3)
    start = F.to_timestamp_ntz(F.date_format("tpep_pickup_datetime", "yyyy-MM-dd HH:00:00"))
    batch = yellow.where(F.col("tpep_pickup_datetime").isNotNull()).groupBy(
        start.alias("window_start"), (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "PULocationID"
    ).agg(F.count(F.lit(1)).alias("trips"))
    assert normalise(got.collect()) == normalise(batch.collect())


def test_green_ingest_stream_restart_and_header_check(spark, scratch_dir, sf):
    configure(spark)
    green = spark.read.parquet(f"{sf}/green_trips.parquet")
    schema = jobs.landing_schema(green.schema)
    landing, lake, ck = f"{scratch_dir}/landing", f"{scratch_dir}/lake", f"{scratch_dir}/ck"
    land(month_filter(green, [12, 3]), landing, "csv")
    jobs.ingest_green_files(spark, landing, lake, ck, schema)
    land(month_filter(green, [1, 2, 4, 5, 6, 7, 8, 9, 10, 11]), landing, "csv")
    out = jobs.ingest_green_files(spark, landing, lake, ck, schema, max_files_per_trigger=4)
    assert out.count() == green.count()
    per_month = {r["month"]: r["n"] for r in out.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_month == {
        int(r["m"]): r["n"]
        for r in green.groupBy(F.regexp_extract("source_file", r"-(\d{2})\.", 1).alias("m"))
        .agg(F.count(F.lit(1)).alias("n")).collect()
    }
    # A made-up file whose header names other columns stops the stream.
    bad = f"{scratch_dir}/bad"
    os.makedirs(f"{bad}/x")
    with open(f"{bad}/x/green_tripdata_2020-01.csv", "w") as f:
        f.write("a,b\n1,2\n")
    with pytest.raises((StreamingQueryException, PySparkException, Py4JJavaError)):
        jobs.ingest_green_files(spark, bad, f"{scratch_dir}/lake2", f"{scratch_dir}/ck2", schema)


def test_green_ingest_keeps_months_that_arrive_in_several_files(spark, scratch_dir, sf):
    configure(spark)
    green = spark.read.parquet(f"{sf}/green_trips.parquet")
    schema = jobs.landing_schema(green.schema)
    landing, lake, ck = f"{scratch_dir}/landing", f"{scratch_dir}/lake", f"{scratch_dir}/ck"
    parts = green.withColumn("part", F.abs(F.hash("lpep_pickup_datetime", "total_amount")) % 3)
    for part in range(3):
        land(parts.where(F.col("part") == part).drop("part"), landing, "csv")
        out = jobs.ingest_green_files(spark, landing, lake, ck, schema, max_files_per_trigger=5)
    count = [F.count(F.lit(1)).alias("n")]
    expected = green.groupBy("source_file").agg(*count).collect()
    assert normalise(out.groupBy("source_file").agg(*count).collect()) == normalise(expected)


def test_fhv_text_columns_schema():
    assert [f.name for f in jobs.text_schema(FHV_COLUMNS).fields] == list(FHV_COLUMNS)


def test_counts_before_any_file_lands_are_empty(spark, scratch_dir, sf):
    configure(spark)
    trips = spark.read.parquet(f"{sf}/fhvhv_trips.parquet")
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    got = jobs.pickup_day_counts(spark, landing, f"{scratch_dir}/sink", f"{scratch_dir}/ck",
                                 jobs.landing_schema(trips.schema))
    assert got.count() == 0 and got.columns == ["pickup_day", "trips"]
