"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripline.session import run_folder


def materialise(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet in a new folder that all executors share, and read it back.

    This cuts the lineage: a lost executor costs a read of the files, not the
    steps before them.  It also lets adaptive execution split skewed joins on
    the table, which it can't do right behind an aggregate.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
