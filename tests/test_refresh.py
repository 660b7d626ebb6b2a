"""Scheduled refreshes that stop partway, months in several files, and repairs that leave sound months alone."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalise
from tripline.__main__ import main
from tripline.feeds import GREEN_COLUMNS, RAW_TYPES
from tripline.plans import load_audit, refresh, warehouse
from tripline.plans.ingest import with_file_month
from tripline.session import configure
from tripline.sinks.files import csv_writer

GREEN = "VendorID long, lpep_pickup_datetime string, passenger_count long, PULocationID long, total_amount double, source_file string"


def made_up_green(spark):
    rows = [
        (k % 2 + 1, f"2019-0{k % 3 + 1}-11 10:00:0{k % 10}", [None, 1, 2][k % 3], [None, 7, 9][k % 4 % 3], float(k - 5), f"green_tripdata_2019-0{k % 3 + 1}.csv.gz")
        for k in range(40)
    ]
    df = spark.createDataFrame(rows, GREEN)
    missing = [f"CAST(NULL AS {t}) AS {c}" for c, t in RAW_TYPES["green"].items() if c not in df.columns]
    return df.selectExpr("*", *missing).select(*GREEN_COLUMNS, "source_file")


def land(df, folder):
    csv_writer(df, "gzip").mode("overwrite").partitionBy("source_file").csv(folder)


@pytest.fixture
def stores(spark, scratch_dir):
    configure(spark)
    return refresh.Stores.below(f"{scratch_dir}/out", f"rides_{uuid.uuid4().hex[:8]}")


def report_of(green):
    filled = with_file_month(warehouse.fill_passenger_count(green))
    return normalise(refresh.pickup_zone_report(filled).select("year", "month", "PULocationID", "trips", "passengers", "revenue").collect())


@pytest.mark.parametrize("step", ["archive_raw", "lake_publish", "replace_months", "publish_report"])
def test_a_stopped_run_is_made_up_for(spark, scratch_dir, stores, monkeypatch, step):
    """The run fails right after one of its steps; the next one neither loses nor doubles a row."""
    green = made_up_green(spark)
    land(green, f"{scratch_dir}/landing")
    real = getattr(refresh, step)

    def stop(*args, **kwargs):
        real(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(refresh, step, stop)
        refresh.refresh_months(spark, f"{scratch_dir}/landing", "green", stores)
    done = refresh.refresh_months(spark, f"{scratch_dir}/landing", "green", stores)
    assert done.months == ((2019, 1), (2019, 2), (2019, 3))
    assert done.missing == warehouse.MissingCounts(14, 0)
    assert normalise(refresh.read_report(spark, stores).collect()) == report_of(green)
    archived = spark.read.option("header", True).csv(f"{stores.archive}/feed=green")
    assert archived.count() == spark.table(stores.table).count() == spark.read.parquet(f"{stores.lake}/green").count() == 40


def test_a_month_in_two_files_and_nothing_new(spark, scratch_dir, stores):
    green = made_up_green(spark)
    for part in (1, 2):
        land(green.where(F.col("VendorID") == part), f"{scratch_dir}/landing/{part}")
        refresh.refresh_months(spark, f"{scratch_dir}/landing", "green", stores)
    assert refresh.refresh_months(spark, f"{scratch_dir}/landing", "green", stores).months == ()
    assert normalise(refresh.read_report(spark, stores).collect()) == report_of(green)


def test_refresh_and_archive_from_the_command_line(spark, scratch_dir, stores, capsys):
    land(made_up_green(spark), f"{scratch_dir}/landing")
    command = ["refresh", "--feed", "green", "--source", f"{scratch_dir}/landing", "--root", f"{scratch_dir}/out", "--table", stores.table]
    assert main(command) == main(command) == 0
    assert capsys.readouterr().out.splitlines() == [
        "refreshed 2019-01, 2019-02, 2019-03; missing passenger_count 14 before, 0 after",
        "refreshed nothing; missing passenger_count 0 before, 0 after",
    ]
    assert main(["archive", "--feed", "green", "--year", "2019", "--source", f"{scratch_dir}/landing", "--archive", f"{scratch_dir}/kept"]) == 0
    assert sorted(x for x in os.listdir(f"{scratch_dir}/kept/feed=green/year=2019") if "=" in x) == ["month=1", "month=2", "month=3"]


def test_repair_touches_faulty_months_only(spark, scratch_dir):
    """January is sound, February doubled in part, March lost, April never in the source."""
    configure(spark)
    nan = float("nan")
    rows = [(1, nan, 1), (1, nan, 1), (1, None, 1), (2, 1.0, 2), (2, nan, 2), (3, 2.0, 3)]
    schema = "PULocationID long, passenger_count double, month long"
    source, loaded = (
        spark.createDataFrame(r, schema).select("PULocationID", "passenger_count", F.format_string("yellow_tripdata_2019-%02d.parquet", "month").alias("source_file"))
        for r in (rows, [*rows[:5], rows[3], (4, 1.0, 4)])
    )
    table = f"rides_{uuid.uuid4().hex[:8]}"
    with_file_month(warehouse.fill_passenger_count(loaded)).write.partitionBy("year", "month").saveAsTable(table)
    files = spark.table(table).where("month = 1").inputFiles()
    found = load_audit.audit_and_repair(spark, source, table)
    assert sorted((r["source_file"][16:23], *r[1:]) for r in found.collect()) == [
        ("2019-01", 3, 3, 0, 0), ("2019-02", 2, 3, 0, 1), ("2019-03", 1, 0, 1, 0), ("2019-04", 0, 1, 0, 1)
    ]
    assert spark.table(table).where("month = 1").inputFiles() == files
    assert load_audit.audit_load(source, spark.table(table)).where("missing_rows + surplus_rows > 0").count() == 0
    assert spark.table(table).count() == len(rows)
