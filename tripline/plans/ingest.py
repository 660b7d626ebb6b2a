"""Ingest flows: raw monthly trip files into the month-partitioned lake.

A row's month is the one named by the file it arrived in (``source_file``),
never its pickup time, so late rows and clock faults stay with their file and
a stray row can never overwrite another month.  Publishing overwrites only the
months present in the run (dynamic partition overwrite), so a rerun replaces
its months and leaves the rest of the lake untouched; output is committed at
the end of the Spark job, so a failed run publishes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripline.feeds import FEEDS, Feed
from tripline.functions import file_feed, file_month, file_year, parse_timestamp
from tripline.operators.aggregates import observed
from tripline.sinks.files import csv_sink, lake_publish, parquet_sink_gzip
from tripline.sources.files import EXACT_TEXT_NULL

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """What a run published: where, how many rows, and the columns with their types."""

    uri: str
    rows: int
    columns: tuple[tuple[str, str], ...]

    def describe(self) -> str:
        cols = ", ".join(f"{n} {t}" for n, t in self.columns)
        return f"{self.rows} rows to {self.uri}: {cols}"


def month_rows(raw: DataFrame, feed: str, year: int, month: int) -> DataFrame:
    """Rows that arrived in the feed's file of the given year and month.

    The test is a prefix match on ``source_file`` (``green_tripdata_2019-04``),
    which Spark pushes into the Parquet scan, so row groups of other months
    are skipped by their statistics.
    """
    return raw.where(F.col("source_file").startswith(f"{feed}_tripdata_{year:04d}-{month:02d}"))


def parse_feed_times(raw: DataFrame, feed: Feed, strict: bool = True) -> DataFrame:
    """Parse a feed's pickup and dropoff columns in place when they are text.

    Other columns keep name, type and value; already typed times pass through.
    """
    types = dict(raw.dtypes)
    text = [c for c in (feed.pickup, feed.dropoff) if types.get(c) == "string"]
    if not text:
        return raw
    return raw.withColumns({c: parse_timestamp(c, strict=strict) for c in text})


def with_file_month(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` taken from ``source_file``."""
    return df.withColumns({"year": file_year("source_file"), "month": file_month("source_file")})


def _publish(df: DataFrame, uri: str, file_format: str, compression: str | None,
             partition_columns: tuple[str, ...] = ("year", "month"), replace_all: bool = False) -> PublishReport:
    rows = lake_publish(df, uri, partition_columns, file_format, compression, replace_all)
    columns = tuple((n, t) for n, t in df.dtypes if n not in partition_columns)
    report = PublishReport(uri, rows, columns)
    log.info("published %s", report.describe())
    return report


def _publish_month(df: DataFrame, uri: str, year: int, month: int, file_format: str, compression: str | None) -> PublishReport:
    """Replace one month's folder, also when there are no rows."""
    observation = Observation()
    # Counted behind the shuffle, so a stage that Spark runs again counts once.
    rows = df.hint("rebalance").observe(observation, F.count(F.lit(1)).alias("rows"))
    folder = f"{uri}/year={year}/month={month}"
    if file_format == "csv":
        csv_sink(rows, folder, compression)
    else:
        parquet_sink_gzip(rows, folder)
    report = PublishReport(uri, observed(observation, ["rows"])["rows"], tuple(df.dtypes))
    log.info("published %s", report.describe())
    return report


def lake_feed_uri(lake: str, feed: str) -> str:
    return f"{lake.rstrip('/')}/{feed}"


def ingest_month_parquet(raw: DataFrame, lake: str, feed: str, year: int, month: int) -> PublishReport:
    """Publish one month of a feed to the lake as gzip Parquet with parsed times.

    ``raw`` holds raw rows with ``source_file``; only the rows of the named
    month's file are published, under ``{lake}/{feed}/year=/month=``.  Time
    text that does not parse fails the job and nothing is published.  Returns
    the row count and the column types of the month.
    """
    descriptor = FEEDS[feed]
    typed = parse_feed_times(month_rows(raw, feed, year, month), descriptor)
    return _publish_month(typed, lake_feed_uri(lake, feed), year, month, "parquet", "gzip")


def ingest_month_csv(raw: DataFrame, lake: str, feed: str, year: int, month: int,
                     compression: str | None = None) -> PublishReport:
    """Copy one month of a feed to the lake as CSV with a header, text unchanged.

    Only the feed's own columns are written, in their own spelling and order;
    ``source_file`` and any index column are left out.  Blanks, case and
    values such as ``123.0`` are kept exactly.
    """
    descriptor = FEEDS[feed]
    rows = month_rows(raw, feed, year, month).select(*descriptor.columns)
    return _publish_month(rows, lake_feed_uri(lake, feed), year, month, "csv", compression)


def backfill_year(raw: DataFrame, lake: str, feed: str, year: int, file_format: str = "csv",
                  compression: str | None = None) -> PublishReport:
    """Ingest every monthly file of a year in one Spark job.

    All twelve months are read and published together; each row goes to the
    month of its file.  Rerunning replaces the whole year, so a second run, or a
    rerun after a stop partway, leaves exactly one copy of every month, and a
    month that has lost its file is gone.
    """
    descriptor = FEEDS[feed]
    rows = with_file_month(raw.where(F.col("source_file").startswith(f"{feed}_tripdata_{year:04d}-")))
    rows = rows.select(*descriptor.columns, "month")
    return _publish(rows, f"{lake_feed_uri(lake, feed)}/year={year}", file_format, compression, ("month",), replace_all=True)


def archive_frame(raw: DataFrame) -> DataFrame:
    """Raw rows laid out for the archive: feed, year and month from the file name, times as text.

    Timestamps become ``yyyy-MM-dd HH:mm:ss`` text (with a fraction only when
    the value has one), so the archive keeps every value exactly.
    """
    cols = []
    for name, dtype in raw.dtypes:
        if name == "source_file":
            continue
        if dtype.startswith("timestamp"):
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(
        *cols,
        file_feed("source_file").alias("feed"),
        file_year("source_file").alias("year"),
        file_month("source_file").alias("month"),
    )


def archive_raw(tables: Iterable[DataFrame], archive: str) -> list[PublishReport]:
    """Store raw trip rows as gzip CSV with a header under ``{archive}/feed=/year=/month=``.

    Each feed keeps its own columns; a rerun replaces the partitions it writes.
    """
    reports = []
    for raw in tables:
        framed = archive_frame(raw)
        reports.append(_publish(framed, archive, "csv", "gzip", ("feed", "year", "month")))
    return reports


def archive_year(raw: DataFrame, archive: str, feed: str, year: int) -> PublishReport:
    """Store one year of a feed like :func:`archive_raw`, replacing all of that year's archive."""
    rows = archive_frame(raw.where(F.col("source_file").startswith(f"{feed}_tripdata_{year:04d}-"))).drop("feed", "year")
    return _publish(rows, f"{archive.rstrip('/')}/feed={feed}/year={year}", "csv", "gzip", ("month",), replace_all=True)


def archived_row_counts(spark, archive: str, feeds: Mapping[str, Iterable[str]]) -> DataFrame:
    """Data rows per (feed, year, month) read back from the archive's gzip CSV files."""
    frames = []
    for feed, columns in feeds.items():
        part = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("nullValue", EXACT_TEXT_NULL)
            .schema(", ".join(f"`{c}` string" for c in columns) + ", year int, month int")
            .csv(f"{archive.rstrip('/')}/feed={feed}")
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(feed).alias("feed"), "year", "month", "rows")
        )
        frames.append(part)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# DuckDB forms of what the ingest flows publish, over the stored tables.
INGEST_GREEN_MONTH_SQL = """
SELECT * REPLACE (strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
                  strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime)
FROM green_trips WHERE source_file = 'green_tripdata_2019-04.csv.gz'
"""

INGEST_FHV_MONTH_CSV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, SR_Flag,
       Affiliated_base_number
FROM fhv_trips WHERE source_file = 'fhv_tripdata_2019-01.csv.gz'
"""

BACKFILL_FHV_YEAR_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, SR_Flag,
       Affiliated_base_number, CAST(substr(source_file, 14, 4) AS INTEGER) AS year,
       CAST(substr(source_file, 19, 2) AS INTEGER) AS month
FROM fhv_trips WHERE substr(source_file, 14, 4) = '2019'
"""

ARCHIVE_ROW_COUNTS_SQL = """
SELECT regexp_extract(source_file, '([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})', 1) AS feed,
       CAST(regexp_extract(source_file, '([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})', 3) AS INTEGER) AS month,
       count(*) AS rows
FROM (SELECT source_file FROM fhv_trips UNION ALL SELECT source_file FROM fhvhv_trips
      UNION ALL SELECT source_file FROM green_trips UNION ALL SELECT source_file FROM yellow_trips)
GROUP BY 1, 2, 3
"""
