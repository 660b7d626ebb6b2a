"""Canonical trip rows shared by the cross-feed reports.

Each feed is projected to the same canonical columns (``feed``, file year and
month, parsed pickup and dropoff times, zone ids as ``bigint`` and, for the
taxi feeds, amounts), so that feeds can be unioned and grouped alike.  Only
the columns a report uses are read from storage: the projection is pruned
down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.feeds import FEEDS, Feed
from tripline.functions import file_month, file_year, parse_timestamp, to_nullable_int
from tripline.sources.files import read_table

TAXI_AMOUNTS = ("trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type")


def canonical(df: DataFrame, feed: Feed, strict: bool = False, extra: Iterable[str] = ()) -> DataFrame:
    """Project one feed's rows to the canonical columns, and the ``extra`` ones as they are.

    Text times are parsed from ``yyyy-MM-dd HH:mm:ss``; text zone ids such as
    ``123.0`` become the whole number 123.  With ``strict`` off, text that does
    not parse becomes NULL instead of failing the job.
    """
    pickup = F.col(feed.pickup)
    dropoff = F.col(feed.dropoff)
    if feed.text_times:
        pickup = parse_timestamp(pickup, strict=strict)
        dropoff = parse_timestamp(dropoff, strict=strict)
    pu = F.col(feed.pickup_zone)
    do = F.col(feed.dropoff_zone)
    if feed.text_zone_ids:
        pu = to_nullable_int(pu, strict=strict)
        do = to_nullable_int(do, strict=strict)
    cols = [
        F.lit(feed.name).alias("feed"),
        F.col("source_file"),
        file_year("source_file").alias("year"),
        file_month("source_file").alias("month"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        pu.cast("long").alias("PULocationID"),
        do.cast("long").alias("DOLocationID"),
    ]
    for name in TAXI_AMOUNTS:
        if feed.amounts:
            cols.append(F.col(name))
        else:
            dtype = "long" if name == "payment_type" else "double"
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols, *extra)


def load_canonical(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    """Read one feed's stored table and project it to canonical columns."""
    feed = FEEDS[feed_name]
    return canonical(read_table(spark, data_dir, feed.table), feed)


def union_feeds(frames: Iterable[DataFrame]) -> DataFrame:
    """Union canonical frames by column name (no shuffle)."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_feeds(spark: SparkSession, data_dir: str, names: Iterable[str]) -> DataFrame:
    """The canonical rows of several feeds in one frame."""
    return union_feeds(load_canonical(spark, data_dir, n) for n in names)
