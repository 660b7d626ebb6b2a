"""Session settings and run-scoped storage locations.

Trip times carry no time zone, so every job pins the session zone to UTC and
keeps times as ``timestamp_ntz``.  Jobs that write files or tables place them
in a fresh folder under the shared folder the cluster names in
``spark.checkpoint.dir``; a session without that setting (a laptop or a unit
test) uses a folder in its warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every trip job relies on and return the session.

    * UTC session zone, so nothing shifts text times by a zone offset.
    * Adaptive execution with partition coalescing and skew-join splitting,
      because a single dispatching base can hold a third of a feed's rows.
    * Dynamic partition overwrite, so publishing a month replaces that month only.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Give a session setting another value for the code inside, and the old one afterwards."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and run output.

    Taken from the session's ``spark.checkpoint.dir``, or from the checkpoint
    folder already given to the Spark context.  Only when neither exists (a
    laptop, a test) a folder in the session's warehouse becomes the context's
    checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder URI under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/tripline/{purpose}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, purpose: str) -> str:
    """Create a fresh catalog database whose managed tables live in the run folder."""
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    location = run_folder(spark, f"warehouse-{purpose}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
