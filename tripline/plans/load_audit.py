"""Check a loaded table against its source, file by file, and repair it.

An appending load that is stopped, or run twice, leaves rows out or doubles them.
Rows have no key and may truly repeat, so the two tables are compared as
multisets: how often each distinct row occurs in either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import file_month, file_year
from tripline.plans.warehouse import fill_passenger_count, replace_months
from tripline.session import run_folder


def audit_load(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Missing and surplus rows of ``loaded`` for each ``source_file`` in either table.

    Rows are equal when every column of ``source`` is, NULL equal to NULL and NaN
    to NaN.  Passenger counts are filled alike on both sides.  Copies are counted
    within each task before any row moves, so a row that repeats a billion times costs no
    more than one.
    """
    columns = source.columns
    sides = [
        fill_passenger_count(df).select(*columns, F.lit(source_side).alias("__source"), F.lit(1 - source_side).alias("__loaded"))
        for df, source_side in ((source, 1), (loaded, 0))
    ]
    copies = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("__source").alias("__source"), F.sum("__loaded").alias("__loaded"))
    return copies.groupBy("source_file").agg(
        F.sum("__source").alias("source_rows"),
        F.sum("__loaded").alias("table_rows"),
        F.sum(F.greatest(F.col("__source") - F.col("__loaded"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("__loaded") - F.col("__source"), F.lit(0))).alias("surplus_rows"),
    )


def repair_load(spark: SparkSession, source: DataFrame, table: str, audit: DataFrame) -> list[tuple[int, int]]:
    """Replace the months of ``table`` in which ``audit`` found a fault; the others aren't touched.

    The table is partitioned by ``year`` and ``month``, as named by ``source_file``.
    Returns the replaced months.
    """
    faulty = audit.where("missing_rows > 0 OR surplus_rows > 0").select(file_year("source_file").alias("year"), file_month("source_file").alias("month"))
    months = sorted((r["year"], r["month"]) for r in faulty.distinct().collect())  # as many as there are monthly files
    replace_months(spark, source, table, months)
    return months


def audit_and_repair(spark: SparkSession, source: DataFrame, table: str) -> DataFrame:
    """Audit ``table``, repair it and audit it again; returns what was wrong before the repair.

    Fails if the repaired table still differs from the source.
    """
    folder = run_folder(spark, "load-audit")
    audit_load(source, spark.table(table)).write.parquet(folder)
    before = spark.read.parquet(folder)
    if repair_load(spark, source, table, before):
        left = audit_load(source, spark.table(table)).where("missing_rows > 0 OR surplus_rows > 0").count()
        if left:
            raise RuntimeError(f"{left} files still differ from {table} after its repair")
    return before


RIDES_LOAD_AUDIT_SQL = """
WITH source AS (
  SELECT * REPLACE (CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 0 ELSE passenger_count END AS passenger_count)
  FROM yellow_trips
), copies AS (
  SELECT *, count(*) AS n FROM source GROUP BY ALL
), loaded AS (
  SELECT source_file, n, CASE source_file
           WHEN 'yellow_tripdata_2019-04.parquet' THEN 2 * n
           WHEN 'yellow_tripdata_2019-12.parquet' THEN 0
           WHEN 'yellow_tripdata_2019-07.parquet' THEN CASE VendorID WHEN 1 THEN 0 WHEN 2 THEN 2 * n ELSE n END
           ELSE n END AS m
  FROM copies
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS source_rows, CAST(sum(m) AS BIGINT) AS table_rows,
       CAST(sum(greatest(n - m, 0)) AS BIGINT) AS missing_rows, CAST(sum(greatest(m - n, 0)) AS BIGINT) AS surplus_rows
FROM loaded GROUP BY source_file
"""
