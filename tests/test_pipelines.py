"""Laws of the ingest, load and layout flows: reruns, failures and pruning."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripline.jobs import pipelines
from tripline.plans import ingest, warehouse
from tripline.plans import yellow as yellow_plans
from tripline.session import configure, run_database
from tripline.sinks.tables import partition_by_day, scan_footprint
from tripline.sources.files import lake_month_scan, read_table


def small(name: str) -> str:
    """The smallest scale's folder (``name`` says which table the caller reads from it)."""
    return os.path.join(data_root(), "sf0.001")


def snapshot(spark, path):
    return sorted(map(lambda r: tuple(map(str, r)), spark.read.parquet(path).collect()))


def test_ingest_rerun_gives_the_same_lake_and_keeps_other_months(spark, scratch_dir):
    configure(spark)
    green = read_table(spark, small("green"), "green_trips")
    lake = f"{scratch_dir}/lake"
    report = ingest.ingest_month_parquet(green, lake, "green", 2019, 3)
    ingest.ingest_month_parquet(green, lake, "green", 2019, 4)
    before = snapshot(spark, f"{lake}/green")
    again = ingest.ingest_month_parquet(green, lake, "green", 2019, 4)
    assert snapshot(spark, f"{lake}/green") == before
    march = lake_month_scan(spark, lake, "green", 2019, 3)
    assert march.count() == report.rows == green.where(F.col("source_file").contains("2019-03")).count()
    assert dict(report.columns)["lpep_pickup_datetime"] == "timestamp_ntz"
    assert again.rows == lake_month_scan(spark, lake, "green", 2019, 4).count()
    assert glob.glob(f"{lake}/green/year=2019/month=4/*.gz.parquet")


def test_unparseable_time_publishes_nothing(spark, scratch_dir):
    configure(spark)
    green = read_table(spark, small("green"), "green_trips")
    # One made-up corrupt time text in the April file.
    broken = green.withColumn(
        "lpep_pickup_datetime",
        F.when(F.monotonically_increasing_id() == 0, F.lit("not a time")).otherwise(F.col("lpep_pickup_datetime")),
    ).withColumn("source_file", F.lit("green_tripdata_2019-04.csv.gz"))
    lake = f"{scratch_dir}/lake"
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.ingest_month_parquet(broken, lake, "green", 2019, 4)
    assert not glob.glob(f"{lake}/green/year=2019/month=4/*.parquet")


def test_backfill_rerun_and_month_from_file_name(spark, scratch_dir):
    configure(spark)
    fhv = read_table(spark, small("fhv"), "fhv_trips")
    lake = f"{scratch_dir}/lake"
    ingest.backfill_year(fhv, lake, "fhv", 2019)
    ingest.backfill_year(fhv, lake, "fhv", 2019)
    back = spark.read.option("header", True).csv(f"{lake}/fhv")
    assert back.count() == fhv.count()
    per_month = {(r["month"]): r["n"] for r in back.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = {
        int(r["source_file"][18:20]): r["n"]
        for r in fhv.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert per_month == expected


def test_append_load_duplicates_and_reload_replaces(spark):
    configure(spark)
    yellow = read_table(spark, small("yellow"), "yellow_trips")
    month_rows = yellow.where(F.col("source_file") == "yellow_tripdata_2019-04.parquet").count()
    db = run_database(spark, "test")
    first = warehouse.load_month(yellow, f"{db}.rides", 2019, 4)
    warehouse.load_month(yellow, f"{db}.rides", 2019, 4)
    assert spark.table(f"{db}.rides").count() == 2 * month_rows
    assert first.rows == month_rows and first.missing_after == 0
    assert first.missing_before == yellow.where(
        (F.col("source_file") == "yellow_tripdata_2019-04.parquet")
        & (F.col("passenger_count").isNull() | F.isnan("passenger_count"))
    ).count()
    warehouse.reload_months(spark, yellow, f"{db}.replaced", [(2019, 4), (2019, 5), (2019, 4)])
    table = spark.table(f"{db}.replaced")
    assert table.where("month = 4").count() == month_rows
    assert table.select("month").distinct().count() == 2


def test_external_table_keeps_files_and_refuses_managed(spark, scratch_dir):
    configure(spark)
    db = run_database(spark, "test")
    src = f"{scratch_dir}/ext"
    spark.createDataFrame([("B1",), ("b1",), (None,)], "dispatching_base_num string").write.parquet(src)
    warehouse.external_table(spark, f"{db}.ext", src, "parquet", "dispatching_base_num STRING")
    assert warehouse.rows_and_bases(spark.table(f"{db}.ext")).first().asDict() == {"trips": 3, "dispatching_bases": 2}
    warehouse.external_table(spark, f"{db}.ext", src, "parquet", "dispatching_base_num STRING")
    assert glob.glob(f"{src}/*.parquet")
    spark.range(1).write.saveAsTable(f"{db}.managed")
    with pytest.raises(ValueError):
        warehouse.external_table(spark, f"{db}.managed", src, "parquet")


def test_day_partitioned_layout_prunes_and_sorts(spark):
    configure(spark)
    # At the smallest scale per-file overhead outweighs the pruning, so use the next scale.
    fhv = read_table(spark, os.path.join(data_root(), "sf0.01"), "fhv_trips")
    db = run_database(spark, "test")
    warehouse.materialize_fhv_typed(fhv, f"{db}.plain")
    warehouse.partition_fhv_by_pickup_day(fhv, f"{db}.by_day")
    table = spark.table(f"{db}.by_day")
    assert table.count() == fhv.count()
    comparison = {r["layout"]: r for r in warehouse.layout_scan_comparison(spark, f"{db}.plain", f"{db}.by_day").collect()}
    assert comparison["plain"]["result_rows"] == comparison["day_partitioned"]["result_rows"]
    assert comparison["day_partitioned"]["bytes_read"] < comparison["plain"]["bytes_read"]
    days_in_table = table.select("pickup_day").distinct().count()
    assert comparison["day_partitioned"]["files_read"] < days_in_table
    # Rows inside each stored file are sorted by affiliated base (NULL first).
    one_day = table.where(F.col("pickup_day") == "2019-03-05").select("Affiliated_base_number", "_metadata.file_path")
    for file_rows in one_day.groupBy("file_path").agg(F.collect_list("Affiliated_base_number").alias("v")).collect():
        values = file_rows["v"]
        assert values == sorted(values, key=lambda v: (v is not None, v or ""))


def test_command_line_flow_from_raw_csv_to_table(spark, scratch_dir):
    from tripline.__main__ import main
    from tripline.sinks.files import csv_writer

    configure(spark)
    green = read_table(spark, small("green"), "green_trips")
    landing, lake = f"{scratch_dir}/landing", f"{scratch_dir}/lake"
    csv_writer(green, "gzip").partitionBy("source_file").csv(landing)
    assert main(["ingest", "--feed", "green", "--year", "2019", "--month", "3",
                 "--source", landing, "--lake", lake]) == 0
    published = lake_month_scan(spark, lake, "green", 2019, 3)
    expected = green.where(F.col("source_file") == "green_tripdata_2019-03.csv.gz")
    assert published.count() == expected.count()
    assert dict(published.dtypes)["VendorID"] == "bigint"
    assert dict(published.dtypes)["lpep_pickup_datetime"] == "timestamp_ntz"
    table = f"{run_database(spark, 'cli')}.rides"
    assert main(["load", "--feed", "green", "--year", "2019", "--month", "3", "--lake", lake,
                 "--table", table]) == 0
    assert spark.table(table).count() == expected.count()


def test_typed_materialization_and_session_views(spark):
    from tripline.sinks.tables import materialize_typed, temp_view_sql
    from tripline.functions import to_nullable_int

    configure(spark)
    db = run_database(spark, "test")
    df = spark.createDataFrame([("1.0", "x"), (None, "y")], "PUlocationID string, b string")
    materialize_typed(df, f"{db}.typed", {"PUlocationID": to_nullable_int("PUlocationID")})
    assert dict(spark.table(f"{db}.typed").dtypes)["PUlocationID"] == "bigint"
    out = temp_view_sql(spark, {"t": spark.table(f"{db}.typed")}, "SELECT count(PUlocationID) AS n FROM t")
    assert out.first()["n"] == 1


def test_csv_month_copy_and_archive_rerun_give_the_same_files(spark, scratch_dir):
    configure(spark)
    fhv = read_table(spark, small("fhv"), "fhv_trips")
    lake = f"{scratch_dir}/lake"
    ingest.ingest_month_csv(fhv, lake, "fhv", 2019, 2)
    first = sorted(map(tuple, spark.read.option("header", True).csv(f"{lake}/fhv").collect()), key=str)
    ingest.ingest_month_csv(fhv, lake, "fhv", 2019, 2)
    again = sorted(map(tuple, spark.read.option("header", True).csv(f"{lake}/fhv").collect()), key=str)
    assert first == again and len(first) == fhv.where(F.col("source_file").contains("2019-02")).count()
    archive = f"{scratch_dir}/archive"
    green = read_table(spark, small("green"), "green_trips")
    ingest.archive_raw([green], archive)
    ingest.archive_raw([green], archive)
    cols = {"green": [c for c in green.columns if c != "source_file"]}
    counts = ingest.archived_row_counts(spark, archive, cols)
    assert counts.agg(F.sum("rows")).first()[0] == green.count()
    assert glob.glob(f"{archive}/feed=green/year=2019/month=1/*.csv.gz")


def test_quarantine_and_clean_rows_make_up_the_input(spark, scratch_dir):
    from tripline.plans.yellow import split_quarantine

    configure(spark)
    data_dir = small("yellow")
    yellow = read_table(spark, data_dir, "yellow_trips")
    counts = split_quarantine(yellow, read_table(spark, data_dir, "zones"), f"{scratch_dir}/q")
    clean = spark.read.parquet(f"{scratch_dir}/q/outcome=clean")
    bad = spark.read.parquet(f"{scratch_dir}/q/outcome=quarantine")
    assert clean.count() + bad.count() == yellow.count()
    assert sum(counts.values()) == bad.count()
    assert clean.where(F.col("reason").isNotNull()).count() == 0


def test_backfill_after_a_partial_run_completes_every_month_once(spark, scratch_dir):
    configure(spark)
    fhv = read_table(spark, small("fhv"), "fhv_trips")
    lake = f"{scratch_dir}/lake"
    # A run stopped after three months left only those in the lake.
    first_months = fhv.where(F.regexp_extract("source_file", r"-(\d{2})\.", 1).isin("01", "02", "03"))
    ingest.backfill_year(first_months, lake, "fhv", 2019)
    ingest.backfill_year(fhv, lake, "fhv", 2019)
    back = spark.read.option("header", True).csv(f"{lake}/fhv")
    assert back.count() == fhv.count()
    assert back.select("month").distinct().count() == fhv.select("source_file").distinct().count()


def test_append_writes_chunks_of_bounded_size(spark):
    from tripline.sinks.tables import table_append

    configure(spark)
    db = run_database(spark, "test")
    table_append(spark.range(25).coalesce(1), f"{db}.chunks", chunk_rows=10)
    table_append(spark.range(5).coalesce(1), f"{db}.chunks", chunk_rows=10)
    files = spark.table(f"{db}.chunks").inputFiles()
    assert spark.table(f"{db}.chunks").count() == 30
    assert len(files) == 4


def test_a_month_without_rows_replaces_the_old_one(spark, scratch_dir):
    green = read_table(spark, os.path.join(data_root(), "sf0.001"), "green_trips")
    for month in (3, 4):
        ingest.ingest_month_parquet(green, scratch_dir, "green", 2019, month)
    others = lake_month_scan(spark, scratch_dir, "green", 2019, 3).count()
    assert ingest.ingest_month_parquet(green.limit(0), scratch_dir, "green", 2019, 4).rows == 0
    assert lake_month_scan(spark, scratch_dir, "green", 2019, 4).count() == 0
    assert lake_month_scan(spark, scratch_dir, "green", 2019, 3).count() == others > 0


def test_reloading_a_month_without_rows_empties_it(spark):
    configure(spark)
    table = f"{run_database(spark, 'emptied')}.rides"
    rows = [(1.0, "yellow_tripdata_2019-04.parquet"), (None, "yellow_tripdata_2019-05.parquet")]
    trips = spark.createDataFrame(rows, "passenger_count double, source_file string")
    warehouse.reload_months(spark, trips, table, [(2019, 4), (2019, 5)])
    warehouse.reload_months(spark, trips.where("passenger_count IS NULL"), table, [(2019, 4)])
    assert [tuple(r) for r in spark.table(table).collect()] == [(0.0, rows[1][1], 2019, 5)]


def test_external_csv_table_keeps_empty_text_line_breaks_and_decimals(spark, scratch_dir):
    from tripline.sinks.files import csv_sink

    # Made-up rows: an empty licence, one with a line break and a missing one.
    rows = [("", "12.0"), ("B1\nB2", "7.5"), (None, None)]
    csv_sink(spark.createDataFrame(rows, "dispatching_base_num string, PUlocationID string"), f"{scratch_dir}/csv")
    warehouse.declare_fhv_csv(spark, "made_up_csv", f"{scratch_dir}/csv")
    table = spark.table("made_up_csv")
    assert dict(table.dtypes)["PUlocationID"] == "decimal(38,9)"
    assert tuple(warehouse.rows_and_bases(table).first()) == (3, 2)
    assert {r[0] for r in table.collect()} == {"", "B1\nB2", None}
    spark.sql("DROP TABLE made_up_csv")


def test_loading_a_feed_without_passenger_counts(spark):
    trips = spark.createDataFrame([("B1", "fhvhv_tripdata_2021-01.csv.gz")], "dispatching_base_num string, source_file string")
    report = warehouse.load_month(trips, f"{run_database(spark, 'hire')}.rides", 2021, 1, "fhvhv")
    assert (report.rows, report.missing_before, report.missing_after) == (1, 0, 0)


def test_a_rerun_drops_months_that_have_gone(spark, scratch_dir):
    """A month whose file was withdrawn must not stay in the lake or the archive."""
    fhv = read_table(spark, f"{data_root()}/odd", "fhv_trips")
    without_april = fhv.where("source_file NOT LIKE '%2019-04%'")
    for rows in (fhv, without_april):
        report = ingest.backfill_year(rows, scratch_dir, "fhv", 2019)
        archived = ingest.archive_year(rows, f"{scratch_dir}/archive", "fhv", 2019)
        assert report.rows == archived.rows == rows.count()
    for folder in (f"{scratch_dir}/fhv", f"{scratch_dir}/archive/feed=fhv"):
        found = spark.read.option("header", True).csv(folder)
        assert found.count() == without_april.count()
        assert found.where("month = 4").count() == 0


def test_both_layouts_agree_and_only_days_in_range_are_read(spark):
    for job, day in ((pipelines.active_affiliated_bases, "pickup_day"), (pipelines.trips_for_bases, "dropoff_day")):
        found = job(spark, f"{data_root()}/odd")
        plan = found._jdf.queryExecution().executedPlan().toString()
        filters = next(line for line in plan.splitlines() if "PartitionFilters" in line).split("PartitionFilters: [")[1]
        assert f"{day}#" in filters.split("]")[0]


def test_a_busy_day_is_split_over_several_files(spark, scratch_dir):
    """One (day, base) holds most rows; no task may have to write them all."""
    rows = spark.range(200_000).select(F.lit("B1").alias("base"), F.lit("2019-03-01 10:00:00").cast("timestamp_ntz").alias("at"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    name = f"by_day_{uuid.uuid4().hex[:8]}"
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        partition_by_day(rows.repartition(8), name, "at", "day", ("base",))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert scan_footprint(spark.table(name)).first()["files_read"] > 3


def test_a_borough_without_durations_is_listed(spark):
    trips = spark.createDataFrame([(1, None), (2, "2019-01-01 00:01:00")], "PULocationID long, done string")
    trips = trips.select("PULocationID", F.lit("2019-01-01").cast("timestamp_ntz").alias("tpep_pickup_datetime"), F.col("done").cast("timestamp_ntz").alias("tpep_dropoff_datetime"))
    zones = spark.createDataFrame([(1, "A"), (2, "B")], "LocationID long, Borough string")
    found = yellow_plans.duration_quantiles_by_borough(trips, zones)
    assert {tuple(r) for r in found.collect()} == {("A", 0, None, None), ("B", 1, 60.0, 60.0)}
