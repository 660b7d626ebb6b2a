"""Round trips through the file readers and writers, on rows built here."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tripline.feeds import FHV_COLUMNS
from tripline.sinks.files import csv_sink, lake_publish, parquet_sink_gzip, repartition_write
from tripline.sources.files import (
    csv_scan_inferred,
    csv_scan_strings,
    lake_month_scan,
    parquet_scan,
    read_raw_csv,
)


def write_text(path: str, text: str, compress: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if compress:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)


def test_csv_round_trip_keeps_blanks_nulls_and_commas(spark, scratch_dir):
    rows = [("B00001 ", " x", "a,b"), (None, "", "123.0"), ("b00002", None, None), ("two\nlines", 'a "quoted"\n\n', "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    csv_sink(df, f"{scratch_dir}/out")
    back = csv_scan_strings(spark, f"{scratch_dir}/out")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_inferred_csv_drops_index_and_reads_na_as_missing(spark, scratch_dir):
    # Made up for this test: a pandas-style export with an unnamed index column, NA markers
    # and ids written as floats.
    write_text(f"{scratch_dir}/f.csv", ",base,PUlocationID\n0,B1,264.0\n1,NA,\n2,B2,7.0\n")
    df = csv_scan_inferred(spark, f"{scratch_dir}/f.csv", prefers_decimal=True)
    assert dict(df.dtypes) == {"base": "string", "PUlocationID": "decimal(38,9)"}
    rows = df.collect()
    assert rows[1]["base"] is None
    assert [int(r["PUlocationID"]) if r["PUlocationID"] is not None else None for r in rows] == [264, None, 7]
    plain = csv_scan_strings(spark, f"{scratch_dir}/f.csv")
    assert plain.collect()[1]["base"] == "NA"


def test_raw_csv_checks_header_and_names_source_file(spark, scratch_dir):
    header = ",".join(FHV_COLUMNS)
    line = "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,1.0,2,,B1"
    write_text(f"{scratch_dir}/in/fhv_tripdata_2019-01.csv.gz", f"{header}\n{line}\n", compress=True)
    df = read_raw_csv(spark, f"{scratch_dir}/in", FHV_COLUMNS, recursive=True)
    row = df.first()
    assert row["source_file"] == "fhv_tripdata_2019-01.csv.gz" and row["PUlocationID"] == "1.0"
    reordered = ",".join([FHV_COLUMNS[1], FHV_COLUMNS[0], *FHV_COLUMNS[2:]])
    write_text(f"{scratch_dir}/bad/fhv_tripdata_2019-02.csv", f"{reordered}\n{line}\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_raw_csv(spark, f"{scratch_dir}/bad", FHV_COLUMNS, recursive=True).collect()


def test_header_only_file_reads_no_rows(spark, scratch_dir):
    write_text(f"{scratch_dir}/h/fhv_tripdata_2019-12.csv", ",".join(FHV_COLUMNS) + "\n")
    assert read_raw_csv(spark, f"{scratch_dir}/h", FHV_COLUMNS, recursive=True).count() == 0


def test_gzip_parquet_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, None), (2, "x")], "a bigint, b string")
    parquet_sink_gzip(df, f"{scratch_dir}/p")
    assert glob.glob(f"{scratch_dir}/p/*.gz.parquet")
    assert sorted(map(tuple, parquet_scan(spark, f"{scratch_dir}/p").collect()), key=str) == [(1, None), (2, "x")]


def test_lake_publish_replaces_only_present_months(spark, scratch_dir):
    lake = f"{scratch_dir}/lake/green"
    first = spark.createDataFrame([(1, 2019, 1), (2, 2019, 2)], "v bigint, year int, month int")
    lake_publish(first, lake)
    second = spark.createDataFrame([(3, 2019, 2), (4, 2019, 2)], "v bigint, year int, month int")
    lake_publish(second, lake)
    lake_publish(second, lake)
    assert [r["v"] for r in lake_month_scan(spark, f"{scratch_dir}/lake", "green", 2019, 1).collect()] == [1]
    assert sorted(r["v"] for r in lake_month_scan(spark, f"{scratch_dir}/lake", "green", 2019, 2).collect()) == [3, 4]


def test_repartition_write_makes_even_files(spark, scratch_dir):
    repartition_write(spark.range(12_000).withColumn("x", F.col("id") * 2), f"{scratch_dir}/r", 12)
    files = glob.glob(f"{scratch_dir}/r/*.parquet")
    assert len(files) == 12
    counts = [spark.read.parquet(f).count() for f in files]
    assert sum(counts) == 12_000 and max(counts) - min(counts) <= 0.05 * max(counts)


def test_parquet_months_with_different_types(spark, scratch_dir):
    # Made-up months: ids stored as int64 in one file and as double (with a NaN) in the next.
    spark.createDataFrame([(1, "a"), (None, "b")], "PUlocationID bigint, x string").write.parquet(f"{scratch_dir}/m1")
    spark.createDataFrame([(2.0,), (float("nan"),)], "PUlocationID double").write.parquet(f"{scratch_dir}/m2")
    from tripline.sources.files import parquet_scan_typed

    df = parquet_scan_typed(spark, [f"{scratch_dir}/m1", f"{scratch_dir}/m2"], {"PUlocationID": "bigint", "x": "string"})
    assert dict(df.dtypes) == {"PUlocationID": "bigint", "x": "string"}
    assert sorted(map(tuple, df.collect()), key=str) == sorted([(1, "a"), (None, "b"), (2, None), (None, None)], key=str)
