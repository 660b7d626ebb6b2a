"""Questions asked of raw for-hire trips: dispatching bases, affiliations,
missing zones, derived durations and zone labels.

For-hire rows arrive as text.  Base licences are compared after trimming
blanks and upper-casing where a question says so, and exactly as stored
otherwise; zone ids written ``123.0`` are read as the whole number 123.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions import (
    duration_seconds,
    file_month,
    normalise_base,
    parse_timestamp,
    to_nullable_int,
    zone_label,
)
from tripline.operators.aggregates import count_if
from tripline.operators.filters import closed_range, day_range, text_time_range

BASE = "dispatching_base_num"
AFFILIATED = "Affiliated_base_number"
LICENCE = r"^B\d{5}$"


def trips_without_locations(fhv: DataFrame) -> DataFrame:
    """Trips whose pickup and dropoff zone ids are both missing."""
    both = F.col("PUlocationID").isNull() & F.col("DOlocationID").isNull()
    return fhv.where(both).agg(F.count(F.lit(1)).alias("trips"))


TRIPS_WITHOUT_LOCATIONS_SQL = """
SELECT count(*) AS trips FROM fhv_trips WHERE PUlocationID IS NULL AND DOlocationID IS NULL
"""


def distinct_base_pairs(fhv: DataFrame) -> DataFrame:
    """Distinct (dispatching, affiliated) base pairs exactly as stored; NULL is a value."""
    return fhv.select(BASE, AFFILIATED).distinct()


DISTINCT_BASE_PAIRS_SQL = """
SELECT DISTINCT dispatching_base_num, Affiliated_base_number FROM fhv_trips
"""


def active_bases_per_month(fhv: DataFrame) -> DataFrame:
    """Exact distinct dispatching bases per file month, normalised and as stored.

    Rows are first reduced to distinct (month, stored licence) pairs, a set
    bounded by the licence pool; both exact distinct counts are then taken on
    that small set, so no row-level expansion is shuffled.
    """
    pairs = (
        fhv.select(file_month("source_file").alias("month"), F.col(BASE))
        .distinct()
    )
    return pairs.groupBy("month").agg(
        F.count_distinct(normalise_base(BASE)).alias("dispatching_bases"),
        F.count(BASE).alias("raw_values"),
    )


ACTIVE_BASES_PER_MONTH_SQL = """
SELECT CAST(substr(source_file, 19, 2) AS INTEGER) AS month,
       count(DISTINCT upper(trim(dispatching_base_num))) AS dispatching_bases,
       count(DISTINCT dispatching_base_num) AS raw_values
FROM fhv_trips GROUP BY 1
"""


def approx_distinct_bases_per_month(fhv: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct normalised dispatching bases per file month (HyperLogLog++).

    Each task keeps a fixed-size sketch per month, so the estimate costs one
    shuffle of sketches whatever the number of rows.  A relative standard
    error of 1.5% (8192 registers) keeps a 5% error bound more than four
    standard errors away.
    """
    return fhv.groupBy(file_month("source_file").alias("month")).agg(
        F.approx_count_distinct(normalise_base(BASE), rsd).cast("long").alias("approx_bases")
    )


def monthly_trips_per_base(fhv: DataFrame) -> DataFrame:
    """Trips per normalised dispatching base and file month; NULL base is a group."""
    return fhv.groupBy(
        normalise_base(BASE).alias(BASE), file_month("source_file").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"))


MONTHLY_TRIPS_PER_BASE_SQL = """
SELECT upper(trim(dispatching_base_num)) AS dispatching_base_num,
       CAST(substr(source_file, 19, 2) AS INTEGER) AS month, count(*) AS trips
FROM fhv_trips GROUP BY 1, 2
"""


def shared_ride_counts_by_base(fhv: DataFrame) -> DataFrame:
    """Trips and shared-ride requests (``SR_Flag`` text ``1``) per normalised base."""
    return fhv.groupBy(normalise_base(BASE).alias(BASE)).agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(F.col("SR_Flag") == F.lit("1")).alias("shared_rides"),
    )


SHARED_RIDE_COUNTS_BY_BASE_SQL = """
SELECT upper(trim(dispatching_base_num)) AS dispatching_base_num, count(*) AS trips,
       CAST(count_if(coalesce(SR_Flag = '1', false)) AS BIGINT) AS shared_rides
FROM fhv_trips GROUP BY 1
"""


def base_affiliation_mismatch(fhv: DataFrame) -> DataFrame:
    """Per normalised dispatching base, trips split by how their affiliated base relates.

    Each trip falls in exactly one class, tested in order: no affiliation
    (NULL); the same base; another valid licence (``B`` and five digits after
    normalising); an invalid value.  The four counts add up to ``trips``.
    """
    base = normalise_base(BASE)
    aff = normalise_base(AFFILIATED)
    klass = (
        F.when(aff.isNull(), F.lit("none"))
        .when(aff == base, F.lit("same"))
        .when(aff.rlike(LICENCE), F.lit("other"))
        .otherwise(F.lit("invalid"))
    )
    rows = fhv.select(base.alias(BASE), klass.alias("klass")).where(F.col(BASE).isNotNull())
    return rows.groupBy(BASE).agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(F.col("klass") == "same").alias("same_base"),
        count_if(F.col("klass") == "other").alias("other_base"),
        count_if(F.col("klass") == "none").alias("no_affiliation"),
        count_if(F.col("klass") == "invalid").alias("invalid_affiliation"),
    )


BASE_AFFILIATION_MISMATCH_SQL = """
WITH t AS (
  SELECT upper(trim(dispatching_base_num)) AS b, upper(trim(Affiliated_base_number)) AS a
  FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
), c AS (
  SELECT b, CASE WHEN a IS NULL THEN 'none' WHEN a = b THEN 'same'
                 WHEN regexp_full_match(a, 'B[0-9]{5}') THEN 'other' ELSE 'invalid' END AS k
  FROM t
)
SELECT b AS dispatching_base_num, count(*) AS trips,
       CAST(count_if(k = 'same') AS BIGINT) AS same_base,
       CAST(count_if(k = 'other') AS BIGINT) AS other_base,
       CAST(count_if(k = 'none') AS BIGINT) AS no_affiliation,
       CAST(count_if(k = 'invalid') AS BIGINT) AS invalid_affiliation
FROM c GROUP BY 1
"""


def top_dispatching_bases(fhv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` normalised dispatching bases with most trips; NULL excluded; ties by licence."""
    counted = (
        fhv.select(normalise_base(BASE).alias(BASE))
        .where(F.col(BASE).isNotNull())
        .groupBy(BASE)
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return counted.orderBy(F.col("trips").desc(), F.col(BASE).asc()).limit(k)


TOP_DISPATCHING_BASES_SQL = """
SELECT upper(trim(dispatching_base_num)) AS dispatching_base_num, count(*) AS trips
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
GROUP BY 1 ORDER BY trips DESC, dispatching_base_num ASC LIMIT 10
"""


def derive_trip_columns(fhv: DataFrame, view: str | None = "fhv_trips_derived") -> DataFrame:
    """Keep every column and add parsed times and the duration in whole seconds.

    ``pickup_date_timestamp`` and ``dropoff_date_timestamp`` are parsed from
    ``yyyy-MM-dd HH:mm:ss`` without a zone; ``duration`` may be negative and is
    NULL when a time is.  When ``view`` is given the result is also
    registered under that name for SQL.
    """
    out = fhv.withColumns(
        {
            "pickup_date_timestamp": parse_timestamp("pickup_datetime"),
            "dropoff_date_timestamp": parse_timestamp("dropOff_datetime"),
        }
    ).withColumn("duration", duration_seconds("pickup_date_timestamp", "dropoff_date_timestamp"))
    if view:
        out.createOrReplaceTempView(view)
    return out


DERIVE_TRIP_COLUMNS_SQL = """
SELECT *, strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_date_timestamp,
       strptime(dropOff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_date_timestamp,
       epoch(strptime(dropOff_datetime, '%Y-%m-%d %H:%M:%S'))::BIGINT
         - epoch(strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S'))::BIGINT AS duration
FROM fhv_trips
"""


def fhv_to_zone_names(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with parsed pickup time, whole-number zone ids and ``Borough/Zone`` labels.

    Trips whose ids are missing or unknown are kept, with NULL labels.
    """
    labels = zones.select(F.col("LocationID"), zone_label("Borough", "Zone").alias("label"))
    trips = fhv.select(
        BASE,
        parse_timestamp("pickup_datetime").alias("pickup_datetime"),
        to_nullable_int("PUlocationID").alias("PULocationID"),
        to_nullable_int("DOlocationID").alias("DOLocationID"),
    )
    pu = labels.select(F.col("LocationID").alias("__pu"), F.col("label").alias("pickup_loc"))
    do = labels.select(F.col("LocationID").alias("__do"), F.col("label").alias("dropoff_loc"))
    out = trips.join(pu, F.col("PULocationID") == F.col("__pu"), "left").join(
        do, F.col("DOLocationID") == F.col("__do"), "left"
    )
    return out.select(BASE, "pickup_datetime", "PULocationID", "DOLocationID", "pickup_loc", "dropoff_loc")


FHV_TO_ZONE_NAMES_SQL = """
SELECT t.dispatching_base_num, strptime(t.pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       CAST(CAST(t.PUlocationID AS DECIMAL(38, 9)) AS BIGINT) AS PULocationID,
       CAST(CAST(t.DOlocationID AS DECIMAL(38, 9)) AS BIGINT) AS DOLocationID,
       CASE WHEN pz.LocationID IS NOT NULL THEN concat(pz.Borough, '/', pz.Zone) END AS pickup_loc,
       CASE WHEN dz.LocationID IS NOT NULL THEN concat(dz.Borough, '/', dz.Zone) END AS dropoff_loc
FROM fhv_trips t
LEFT JOIN zones pz ON CAST(CAST(t.PUlocationID AS DECIMAL(38, 9)) AS BIGINT) = pz.LocationID
LEFT JOIN zones dz ON CAST(CAST(t.DOlocationID AS DECIMAL(38, 9)) AS BIGINT) = dz.LocationID
"""


def active_affiliated_bases(
    fhv: DataFrame, lo: str = "2019-03-01", hi: str = "2019-03-31", day_col: str | None = None
) -> DataFrame:
    """Distinct affiliated bases (as stored, NULL a value) of trips picked up in ``[lo, hi]``.

    On a table partitioned by pickup day pass ``day_col``: the day predicate
    prunes every partition outside the range and the exact time predicate is kept.
    """
    if dict(fhv.dtypes).get("pickup_datetime") == "string":
        predicate = text_time_range("pickup_datetime", lo, hi)
    else:
        predicate = closed_range("pickup_datetime", lo, hi)
    if day_col is not None:
        predicate = day_range(day_col, lo, hi) & predicate
    return fhv.where(predicate).select(AFFILIATED).distinct()


ACTIVE_AFFILIATED_BASES_SQL = """
SELECT DISTINCT Affiliated_base_number FROM fhv_trips
WHERE strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S')
      BETWEEN TIMESTAMP '2019-03-01 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'
"""

DEFAULT_BASES = ("B16255", "B10052", "B14710")


def trips_for_bases(
    fhv: DataFrame,
    lo: str = "2019-01-01",
    hi: str = "2019-03-31",
    bases: Sequence[str] = DEFAULT_BASES,
    day_col: str | None = None,
) -> DataFrame:
    """Trips dropped off in ``[lo, hi]`` by one of the listed bases (exact text match).

    On a table partitioned by dropoff day pass ``day_col`` to read only the
    partitions in range.
    """
    dropoff_col = "dropoff_datetime" if "dropoff_datetime" in fhv.columns else "dropOff_datetime"
    if dict(fhv.dtypes)[dropoff_col] == "string":
        in_range = text_time_range(dropoff_col, lo, hi)
    else:
        in_range = closed_range(dropoff_col, lo, hi)
    predicate = F.col(BASE).isin(list(bases)) & in_range
    if day_col is not None:
        predicate = day_range(day_col, lo, hi) & predicate
    return fhv.where(predicate).agg(F.count(F.lit(1)).alias("trips"))


TRIPS_FOR_BASES_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE dispatching_base_num IN ('B16255', 'B10052', 'B14710')
  AND strptime(dropOff_datetime, '%Y-%m-%d %H:%M:%S')
      BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'
"""


def base_daily_activity(fhv: DataFrame) -> DataFrame:
    """Trips per normalised dispatching base and pickup day (NULL base and NULL day are groups).

    Shows when a licence goes dormant or bursts; one partial count per task
    and group, so a base holding a third of the trips costs no more than any other.
    """
    day = F.to_date(parse_timestamp("pickup_datetime", strict=False))
    return fhv.groupBy(normalise_base(BASE).alias(BASE), day.alias("pickup_day")).agg(
        F.count(F.lit(1)).alias("trips")
    )


BASE_DAILY_ACTIVITY_SQL = """
SELECT upper(trim(dispatching_base_num)) AS dispatching_base_num,
       CAST(try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_day, count(*) AS trips
FROM fhv_trips GROUP BY 1, 2
"""
