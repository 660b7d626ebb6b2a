"""Streaming jobs over a landing folder of monthly files.

Each job runs its query with an ``availableNow`` trigger: it takes every file
that has landed and not yet been processed, then stops; run again (on a
schedule or after a failure) with the same checkpoint, it takes only the
files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.feeds import FEEDS, FHV_COLUMNS
from tripline.functions import file_month, normalise_base, to_day
from tripline.sources.files import text_schema
from tripline.streaming.counts import current_counts, hourly_windows, running_counts, start_counts
from tripline.streaming.ingest import start_lake_ingest, streamed_lake
from tripline.streaming.sources import file_stream


def landing_schema(table_schema: StructType) -> StructType:
    """The schema of a feed's landed files: the table's columns without ``source_file``."""
    return StructType([f for f in table_schema.fields if f.name != "source_file"])


def ingest_green_files(spark: SparkSession, landing: str, lake: str, checkpoint: str,
                       schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest newly landed green CSV files into the lake; return the green lake afterwards."""
    stream = file_stream(spark, landing, "csv", schema, max_files_per_trigger)
    start_lake_ingest(stream, lake, "green", checkpoint).awaitTermination()
    return streamed_lake(spark, lake, "green")


def pickup_day_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                      schema: StructType, file_format: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep trips per pickup day of newly landed high-volume files; return the current counts."""
    stream = file_stream(spark, landing, file_format, schema, max_files_per_trigger)
    keys = [to_day("pickup_datetime").alias("pickup_day")]
    start_counts(stream, keys, sink, checkpoint).awaitTermination()
    return current_counts(spark, sink, ["pickup_day"], schema=running_counts(stream, keys).schema)


def base_month_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep trips per normalised dispatching base and file month of newly landed for-hire CSV files."""
    stream = file_stream(spark, landing, "csv", text_schema(FHV_COLUMNS), max_files_per_trigger)
    keys = [
        normalise_base("dispatching_base_num").alias("dispatching_base_num"),
        file_month("source_file").alias("month"),
    ]
    start_counts(stream, keys, sink, checkpoint).awaitTermination()
    return current_counts(spark, sink, ["dispatching_base_num", "month"], schema=running_counts(stream, keys).schema)


def zone_hour_windows(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                      schema: StructType, file_format: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep trips per pickup zone in one-hour event-time windows of newly landed yellow files.

    No watermark is set, so no row is dropped as late; rows with no pickup
    time belong to no window and are left out.
    """
    pickup = FEEDS["yellow"].pickup
    stream = file_stream(spark, landing, file_format, schema, max_files_per_trigger)
    stream = stream.where(F.col(pickup).isNotNull())
    keys = [hourly_windows(pickup).alias("window"), F.col("PULocationID")]
    start_counts(stream, keys, sink, checkpoint).awaitTermination()
    counts = current_counts(spark, sink, ["window", "PULocationID"], schema=running_counts(stream, keys).schema)
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "PULocationID",
        "trips",
    )
