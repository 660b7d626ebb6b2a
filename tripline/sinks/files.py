"""File writers.

Every writer replaces what it targets: a rerun gives the same files.  Lake
writes overwrite partitions dynamically, so publishing a month replaces that
month only and leaves the others untouched.  Files are committed by Spark's
job commit, so a failed job publishes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripline.operators.aggregates import observed


def parquet_sink_gzip(df: DataFrame, uri: str) -> None:
    """Write gzip-compressed Parquet, replacing what was there."""
    df.write.mode("overwrite").option("compression", "gzip").parquet(uri)


# A CSV file whose text may hold line breaks is read by one task, so files stay this small.
CSV_FILE_ROWS = 1_000_000


def csv_writer(df: DataFrame, compression: str | None = None):
    """A CSV writer with a header that keeps text exactly.

    Blanks at either end are kept (Spark trims them by default when writing),
    NULL is an empty field and an empty string is written quoted, so both
    read back as they were.  No index column is written.
    """
    writer = (
        df.write.option("header", True)
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
    )
    if compression:
        writer = writer.option("compression", compression)
    return writer


def csv_sink(df: DataFrame, uri: str, compression: str | None = None) -> None:
    """Write CSV with a header and no index column, replacing what was there."""
    csv_writer(df, compression).mode("overwrite").csv(uri)


def lake_publish(
    df: DataFrame,
    uri: str,
    partition_columns: Sequence[str] = ("year", "month"),
    file_format: str = "parquet",
    compression: str | None = None,
    replace_all: bool = False,
) -> int:
    """Publish rows into a partitioned lake folder, replacing only the partitions present in ``df``; returns their number.

    With ``replace_all`` everything below ``uri`` is replaced, so a partition that no longer has rows goes.

    Rows are first rebalanced on their partition values, so each task writes
    few files; adaptive execution splits a partition that holds far more rows
    than the rest (one month can hold a third of a feed) over several tasks
    and merges small ones.
    """
    cols = list(partition_columns)
    observation = Observation()
    # Counted behind the shuffle, so a stage that Spark runs again counts once.
    out = df.hint("rebalance", *cols).observe(observation, F.count(F.lit(1)).alias("rows"))
    if file_format == "csv":
        writer = csv_writer(out, compression)
    else:
        writer = out.write
        if compression:
            writer = writer.option("compression", compression)
    (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(*cols)
        .format(file_format)
        .save(uri)
    )
    return observed(observation, ["rows"])["rows"]


def repartition_write(df: DataFrame, uri: str, n: int = 12) -> None:
    """Spread rows evenly over exactly ``n`` Parquet files, replacing earlier output.

    Round-robin repartitioning gives files whose row counts differ by at most
    one row per input partition.
    """
    df.repartition(n).write.mode("overwrite").parquet(uri)
