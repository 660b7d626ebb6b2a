"""Joins of trips to the zone lookup.

No join carries a hint: Spark broadcasts a lookup that is small in bytes and
shuffles one that has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_zone(
    trips: DataFrame,
    zones: DataFrame,
    key: str,
    zone_columns: dict[str, str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join trips to the zone lookup on ``trips[key] == LocationID``.

    ``zone_columns`` maps lookup columns to the names they take in the result
    (default: ``Borough``, ``Zone``).  With an inner join a trip whose id is
    NULL or not in the lookup drops out; ``how="left"`` keeps it with NULLs.
    """
    names = zone_columns or {"Borough": "Borough", "Zone": "Zone"}
    lookup = zones.select(
        F.col("LocationID").alias("__zone_id"),
        *[F.col(src).alias(dst) for src, dst in names.items()],
    )
    joined = trips.join(lookup, F.col(key) == F.col("__zone_id"), how)
    return joined.drop("__zone_id")


def join_both_zones(
    trips: DataFrame,
    zones: DataFrame,
    pickup_key: str = "PULocationID",
    dropoff_key: str = "DOLocationID",
    columns: tuple[str, ...] = ("Borough", "Zone"),
    how: str = "inner",
) -> DataFrame:
    """Join the zone lookup twice, once for the pickup and once for the dropoff.

    Lookup columns come back prefixed ``pickup_`` and ``dropoff_``.  With an
    inner join both ids must match.
    """
    lookup = zones.select("LocationID", *columns)
    pu = lookup.select(
        F.col("LocationID").alias("__pu_id"), *[F.col(c).alias(f"pickup_{c}") for c in columns]
    )
    do = lookup.select(
        F.col("LocationID").alias("__do_id"), *[F.col(c).alias(f"dropoff_{c}") for c in columns]
    )
    out = trips.join(pu, F.col(pickup_key) == F.col("__pu_id"), how)
    out = out.join(do, F.col(dropoff_key) == F.col("__do_id"), how)
    return out.drop("__pu_id", "__do_id")


def zone_membership(trips: DataFrame, zones: DataFrame, key: str, flag: str, where=None) -> DataFrame:
    """Add a boolean ``flag``: the trip's ``key`` id is a zone (optionally one passing ``where``).

    A left join to the lookup keeps every trip, NULL ids included;
    lookup ids are unique, so no trip is repeated.
    """
    ids = zones if where is None else zones.where(where)
    ids = ids.select(F.col("LocationID").alias(f"__{flag}_id"))
    joined = trips.join(ids, F.col(key) == F.col(f"__{flag}_id"), "left")
    return joined.withColumn(flag, F.col(f"__{flag}_id").isNotNull()).drop(f"__{flag}_id")
