"""Running counts kept up to date while files stream in.

The aggregation state lives in the query's checkpoint (state store), so no
row is ever dropped for arriving late and a restart resumes exactly where it
stopped.  Each micro-batch emits the groups it changed, with their full
current counts, and appends them to a change table partitioned by batch id;
a rerun of a batch overwrites its own partition only, so a retried batch is
never counted twice.  The current counts are the latest row of every group.

Every ``SNAPSHOT_EVERY`` batches all current counts are written as a snapshot
beside the changes.  A reader takes the newest snapshot and the few batches
since, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch_id"

#: Batches from one snapshot of all counts to the next.
SNAPSHOT_EVERY = 50


def write_changes(sink: str, count_name: str = "trips"):
    """A ``foreachBatch`` function appending one batch's changed groups under ``batch_id=``."""

    def write(changes: DataFrame, batch_id: int) -> None:
        _write_batch(changes, batch_id, sink)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            keys = [c for c in changes.columns if c != count_name]
            # A retried batch must not build on the snapshot that its first try left.
            counts = _latest_counts(changes.sparkSession, sink, keys, count_name, F.col(BATCH) < batch_id)
            if counts is not None:
                _write_batch(counts, batch_id, _snapshots(sink))

    return write


def _write_batch(rows: DataFrame, batch_id: int, folder: str) -> None:
    (
        rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(folder)
    )


def _snapshots(sink: str) -> str:
    # Spark skips names with a leading underscore when it reads the folder above.
    return f"{sink}/_snapshots"


def running_counts(stream: DataFrame, keys: Sequence[Column], count_name: str = "trips") -> DataFrame:
    """Rows of ``stream`` counted per ``keys`` (a streaming aggregation)."""
    return stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def start_counts(stream: DataFrame, keys: Sequence[Column], sink: str, checkpoint: str,
                 count_name: str = "trips", available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start counting ``stream`` rows per ``keys``; changed counts land in ``sink`` every batch."""
    counts = running_counts(stream, keys, count_name)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_changes(sink, count_name))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_counts(spark: SparkSession, sink: str, key_names: Sequence[str],
                   count_name: str = "trips", schema: StructType | None = None) -> DataFrame:
    """The latest count of every group in the change table.

    Before any batch has produced a change the table does not exist yet;
    the counts are then empty (with ``schema``, the counts' schema).
    """
    counts = _latest_counts(spark, sink, key_names, count_name)
    if counts is not None:
        return counts
    if schema is None:
        raise ValueError(f"{sink} holds no counts yet, and no schema is given")
    return spark.createDataFrame([], schema)


def _latest_counts(spark: SparkSession, sink: str, key_names: Sequence[str], count_name: str,
                   usable: Column | None = None) -> DataFrame | None:
    """The newest ``usable`` snapshot, brought up to date with the batches since.

    A per-group ``max_by`` over batch ids aggregates partially in each task,
    so the read costs one shuffle of at most one row per group and task.
    """
    changes, snapshots = _read(spark, sink), _read(spark, _snapshots(sink))
    if changes is None:
        return None
    if snapshots is not None:
        snapshots = snapshots if usable is None else snapshots.where(usable)
        newest = snapshots.agg(F.max(BATCH)).first()[0]
        if newest is not None:
            changes = changes.where(F.col(BATCH) > newest).unionByName(snapshots.where(F.col(BATCH) == newest))
    latest = changes.groupBy(*key_names).agg(F.max_by(count_name, BATCH).alias(count_name))
    return latest.select(*key_names, count_name)


def _read(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without files
            raise
        return None


def hourly_windows(ts: str) -> Column:
    """Consecutive one-hour event-time windows aligned to midnight (start inclusive, end exclusive)."""
    return F.window(F.col(ts), "1 hour")
