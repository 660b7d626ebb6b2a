"""Aggregates.  All of them aggregate partially inside each task before the
shuffle, so a key that holds a third of the rows still sends one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripline.functions import is_missing


def count_rows(df: DataFrame, name: str = "trips") -> DataFrame:
    """One row holding the number of rows, repeated rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, col: str | Column, name: str) -> DataFrame:
    """One row with the exact number of distinct non-NULL values of ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.count_distinct(c).alias(name))


def count_if(predicate: Column) -> Column:
    """Number of rows for which ``predicate`` is true, as ``bigint``; 0 on no match."""
    return F.coalesce(F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name and the table's row count.

    The row count is one aggregate; the column list comes from the schema and
    joins it as a literal array, so no row of the table reaches the driver.
    """
    spec = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.inline(spec), "rows")


def observed(observation: Observation, names: Sequence[str]) -> dict[str, int]:
    """Integer metrics gathered by ``df.observe`` during an action that has finished.

    An action over no rows can finish without reporting any metric; every
    metric is then 0.
    """
    try:
        values = observation.get
    except Py4JJavaError as error:
        # Without any metric Spark has no row to hand over, which fails an assertion there.
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        values = {}
    return {n: int(values.get(n) or 0) for n in names}
