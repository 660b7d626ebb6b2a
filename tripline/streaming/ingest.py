"""Incremental ingest of monthly files into the month-partitioned lake.

Each micro-batch parses the times of the files it picked up and publishes
their rows under ``year=/month=/batch=``.  A batch that is run again after a
failure replaces its own rows only, and the file source's checkpoint guarantees
no file is taken twice, so the lake ends the same whatever the arrival order,
grouping or restarts, also when a month arrives in several files.  A lake folder
belongs to one stream and its checkpoint; the monthly jobs write to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.feeds import FEEDS
from tripline.plans.ingest import lake_feed_uri, parse_feed_times, with_file_month
from tripline.sinks.files import lake_publish


BATCH = "batch"


def publish_batch(lake: str, feed: str):
    """A ``foreachBatch`` function publishing a batch's rows of ``feed`` to the lake."""
    descriptor = FEEDS[feed]

    def publish(batch: DataFrame, batch_id: int) -> None:
        typed = with_file_month(parse_feed_times(batch, descriptor, strict=True))
        rows = typed.withColumn(BATCH, F.lit(batch_id).cast("long"))
        lake_publish(rows, lake_feed_uri(lake, feed), ("year", "month", BATCH), "parquet", "gzip")

    return publish


def streamed_lake(spark: SparkSession, lake: str, feed: str) -> DataFrame:
    """All rows of ``feed`` that a stream has published to ``lake``."""
    return spark.read.parquet(lake_feed_uri(lake, feed)).drop(BATCH)


def start_lake_ingest(stream: DataFrame, lake: str, feed: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the incremental ingest of ``stream`` (see :func:`file_stream`) into ``lake``.

    With ``available_now`` the query processes every file present and stops,
    which suits a scheduled run; otherwise it runs on ``processing_time``.
    """
    writer = stream.writeStream.foreachBatch(publish_batch(lake, feed)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
