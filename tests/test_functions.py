"""Column functions on small rows built here, including the awkward cases."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tripline.functions import (
    date_bound,
    duration_seconds,
    file_feed,
    file_month,
    file_month_end,
    file_month_start,
    file_name_from_path,
    file_year,
    is_missing,
    normalise_base,
    parse_timestamp,
    to_day,
    to_nullable_int,
    truncate_to_day,
    whole_hours,
    zone_label,
)
from tripline.session import configure


def test_parse_timestamp_keeps_null_and_wall_clock(spark):
    df = spark.createDataFrame([("2019-03-10 02:30:00",), (None,), ("2019-01-01 00:00:00",)], "t string")
    rows = df.select(parse_timestamp("t").alias("ts")).collect()
    assert rows[0]["ts"] == datetime(2019, 3, 10, 2, 30)
    assert rows[1]["ts"] is None
    assert dict(df.select(parse_timestamp("t").alias("ts")).dtypes)["ts"] == "timestamp_ntz"


@pytest.mark.parametrize("bad", ["2019-02-30 10:00:00", "yesterday", "2019-01-01T10:00:00", "2019-01-01"])
def test_parse_timestamp_strict_fails_lenient_gives_null(spark, bad):
    df = spark.createDataFrame([(bad,)], "t string")
    assert df.select(parse_timestamp("t", strict=False).alias("ts")).first()["ts"] is None
    with pytest.raises((PySparkException, Py4JJavaError)):
        df.select(parse_timestamp("t").alias("ts")).collect()


def test_duration_ignores_daylight_saving(spark):
    configure(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2019-03-10 01:30:00", "2019-03-10 03:30:00")], "a string, b string")
        out = df.select(duration_seconds(parse_timestamp("a"), parse_timestamp("b")).alias("d")).first()
        assert out["d"] == 7200
    finally:
        configure(spark)


def test_duration_negative_and_null(spark):
    df = spark.createDataFrame(
        [(datetime(2021, 1, 1, 10), datetime(2021, 1, 1, 9)), (None, datetime(2021, 1, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r["d"] for r in df.select(duration_seconds("a", "b").alias("d")).collect()]
    assert got == [-3600, None]


@pytest.mark.parametrize("secs,hours", [(240764, 66), (3599, 0), (-3599, 0), (-3600, -1), (7200, 2)])
def test_whole_hours_truncates_toward_zero(spark, secs, hours):
    assert spark.range(1).select(whole_hours(F.lit(secs)).alias("h")).first()["h"] == hours


def test_date_bound_forms(spark):
    row = spark.range(1).select(
        date_bound("20190115").alias("a"), date_bound("2019-03-01").alias("b"),
        date_bound("2019-03-01 10:11:12").alias("c"),
    ).first()
    assert row["a"] == datetime(2019, 1, 15)
    assert row["b"] == datetime(2019, 3, 1)
    assert row["c"] == datetime(2019, 3, 1, 10, 11, 12)
    with pytest.raises(ValueError):
        date_bound("15/01/2019")


def test_closing_midnight_is_inside_a_closed_range(spark):
    from tripline.operators.filters import closed_range, open_range

    df = spark.createDataFrame(
        [(datetime(2021, 6, 15),), (datetime(2021, 6, 16),), (datetime(2021, 6, 16, 0, 0, 1),), (None,)],
        "t timestamp_ntz",
    )
    assert df.where(closed_range("t", "2021-06-15", "2021-06-16")).count() == 2
    assert df.where(open_range("t", "2021-06-15", "2021-06-16")).count() == 0


def test_to_nullable_int_reads_float_text(spark):
    df = spark.createDataFrame([("264.0",), ("7",), (None,), (" 12 ",), ("12.5",), ("abc",)], "v string")
    got = [r["i"] for r in df.select(to_nullable_int("v").alias("i")).collect()]
    assert got == [264, 7, None, 12, None, None]
    with pytest.raises((PySparkException, Py4JJavaError)):
        df.select(to_nullable_int("v", strict=True).alias("i")).collect()


def test_to_nullable_int_turns_nan_into_null(spark):
    df = spark.createDataFrame([(float("nan"),), (3.0,), (None,)], "v double")
    assert [r["i"] for r in df.select(to_nullable_int("v").alias("i")).collect()] == [None, 3, None]


def test_zone_label_skips_null_parts(spark):
    df = spark.createDataFrame([("Unknown", None), (None, "Zone"), ("A", " B"), (None, None)], "b string, z string")
    got = [r["l"] for r in df.select(zone_label("b", "z").alias("l")).collect()]
    assert got == ["Unknown/", "/Zone", "A/ B", "/"]


def test_missing_means_null_or_nan(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (0.0,)], "v double")
    assert [r["m"] for r in df.select(is_missing("v").alias("m")).collect()] == [True, True, False]


def test_normalise_base(spark):
    df = spark.createDataFrame([("b16255 ",), (" B16255",), (None,)], "v string")
    assert [r["n"] for r in df.select(normalise_base("v").alias("n")).collect()] == ["B16255", "B16255", None]


def test_file_name_fields(spark):
    df = spark.createDataFrame([("fhvhv_tripdata_2021-12.csv.gz",), ("yellow_tripdata_2019-02.parquet",)], "f string")
    rows = df.select(
        file_feed("f").alias("feed"), file_year("f").alias("y"), file_month("f").alias("m"),
        file_month_start("f").alias("s"), file_month_end("f").alias("e"),
    ).collect()
    assert (rows[0]["feed"], rows[0]["y"], rows[0]["m"]) == ("fhvhv", 2021, 12)
    assert rows[0]["s"] == datetime(2021, 12, 1) and rows[0]["e"] == datetime(2022, 1, 1)
    assert rows[1]["e"] == datetime(2019, 3, 1)


def test_file_name_from_path(spark):
    df = spark.createDataFrame(
        [("s3a://b/landing/green_tripdata_2019-04.csv.gz",),
         ("file:/x/source_file=fhv_tripdata_2019-01.csv.gz/part-0000.csv.gz",)], "p string")
    got = [r["f"] for r in df.select(file_name_from_path("p").alias("f")).collect()]
    assert got == ["green_tripdata_2019-04.csv.gz", "fhv_tripdata_2019-01.csv.gz"]


def test_days(spark):
    df = spark.createDataFrame([(datetime(2019, 1, 15, 23, 59, 59),)], "t timestamp_ntz")
    row = df.select(to_day("t").alias("d"), truncate_to_day("t").alias("m")).first()
    assert row["d"] == date(2019, 1, 15) and row["m"] == datetime(2019, 1, 15)
    assert dict(df.select(truncate_to_day("t").alias("m")).dtypes)["m"] == "timestamp_ntz"


def test_checkpoint_root_comes_from_the_session(spark):
    from tripline.session import checkpoint_root, run_folder

    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    assert root.endswith(configured.rstrip("/")) if configured else root
    assert run_folder(spark, "x").startswith(root + "/tripline/x-")


def test_large_floats_stay_whole_numbers(spark):
    rows = spark.createDataFrame([(12345678.0,), (264.0,), (12345678.5,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in rows.select(to_nullable_int("x")).collect()] == [12345678, 264, None, None, None]
