"""Catalog tables: appends, materialized copies, external declarations and
day-partitioned, clustered layouts.

Spark's session catalog cannot replace a Parquet table atomically; "create or
replace" here means overwrite, which is not atomic for readers that are
scanning the table at that moment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows per file written by an append, as the warehouse loader chunked them.
APPEND_CHUNK_ROWS = 500_000


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def is_managed(spark: SparkSession, name: str) -> bool:
    """True when the catalog owns the table's files (dropping it deletes them)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Type").collect()
    return bool(rows) and rows[0]["data_type"].strip().upper() == "MANAGED"


def table_append(df: DataFrame, name: str, chunk_rows: int = APPEND_CHUNK_ROWS) -> None:
    """Append rows to a table, creating it on first use; no deduplication."""
    df.write.mode("append").option("maxRecordsPerFile", chunk_rows).saveAsTable(name)


def materialize_table(df: DataFrame, name: str) -> None:
    """Create or replace a managed table holding ``df``'s rows (not atomic for concurrent readers)."""
    df.write.mode("overwrite").saveAsTable(name)


def materialize_typed(df: DataFrame, name: str, casts: Mapping[str, Column]) -> None:
    """Create or replace a managed table after replacing the named columns by typed expressions."""
    materialize_table(df.withColumns(dict(casts)), name)


def temp_view_sql(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register DataFrames as session views and run a SQL query over them."""
    for view, df in views.items():
        df.createOrReplaceTempView(view)
    return spark.sql(sql)


def partition_by_day(df: DataFrame, name: str, ts_col: str, day_col: str,
                     cluster_keys: Sequence[str] = ()) -> None:
    """Create or replace a table partitioned by the calendar day of ``ts_col``, clustered by keys.

    Rows are rebalanced on the day: adaptive execution splits a day that holds a
    large share of the rows over several tasks, whatever its keys, and merges small
    ones.  Each task sorts its rows, so Parquet statistics can skip row groups on
    the keys.
    """
    with_day = df.withColumn(day_col, F.to_date(F.col(ts_col)))
    order = [day_col, *cluster_keys]
    laid_out = with_day.hint("rebalance", day_col).sortWithinPartitions(*order)
    laid_out.write.mode("overwrite").partitionBy(day_col).saveAsTable(name)


def _refuse_managed(spark: SparkSession, name: str) -> None:
    if table_exists(spark, name) and is_managed(spark, name):
        raise ValueError(f"{name} is a managed table; replacing it by an external declaration would delete its data")


def external_table(spark: SparkSession, name: str, location: str, file_format: str,
                   schema_ddl: str | None = None, options: Mapping[str, str] | None = None) -> None:
    """Create or replace an external table over existing files, copying nothing.

    Dropping or replacing the declaration never deletes the files.  A managed
    table of the same name is refused, since dropping it would delete its data.
    """
    _refuse_managed(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    opts = {"path": location, **(options or {})}
    opt_sql = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    cols = f"({schema_ddl})" if schema_ddl else ""
    spark.sql(f"CREATE TABLE {name} {cols} USING {file_format} OPTIONS ({opt_sql})")


def scan_footprint(df: DataFrame) -> DataFrame:
    """Data files and bytes a scan of ``df`` reads.

    Pass the table with its partition predicates applied.  Spark tells each row's
    file and that file's size without reading a column, and counts the files itself.
    """
    files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.count(F.lit(1)).alias("files_read"), F.coalesce(F.sum("file_size"), F.lit(0)).cast("long").alias("bytes_read"))
