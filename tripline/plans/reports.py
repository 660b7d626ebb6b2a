"""Reports across all four feeds: per-file counts, late rows, duplicates,
daily volumes, validity rules, revenue, airports and zone coverage.

Each report projects the feeds to canonical columns (only the columns it
needs are read), unions them without a shuffle and aggregates once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripline.feeds import FEEDS
from tripline.functions import (
    duration_seconds,
    file_feed,
    file_month,
    file_month_end,
    file_month_start,
    file_year,
    to_day,
    zone_label,
)
from tripline.operators.aggregates import count_if, observed
from tripline.operators.joins import join_zone, zone_membership
from tripline.session import checkpoint_root


def trips_per_file(tables: list[DataFrame]) -> DataFrame:
    """Rows per monthly file of every feed, with the feed, year and month named by the file."""
    files = None
    for t in tables:
        part = t.select("source_file")
        files = part if files is None else files.unionByName(part)
    counted = files.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "source_file",
        file_feed("source_file").alias("feed"),
        file_year("source_file").alias("year"),
        file_month("source_file").alias("month"),
        "rows",
    )


# DuckDB form of the file-name fields, shared by the oracle queries below.
_FEED = "regexp_extract(source_file, '([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})', 1)"
_YEAR = "CAST(regexp_extract(source_file, '([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})', 2) AS INTEGER)"
_MONTH = "CAST(regexp_extract(source_file, '([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})', 3) AS INTEGER)"
_TS = "try_strptime({0}, '%Y-%m-%d %H:%M:%S')"
_ID = "CAST(TRY_CAST({0} AS DECIMAL(38, 9)) AS BIGINT)"

# Canonical rows of the four feeds in DuckDB, the shape the Spark reports build.
CANONICAL_SQL = f"""
  SELECT 'fhv' AS feed, source_file, {_TS.format('pickup_datetime')} AS pickup_datetime,
         {_TS.format('dropOff_datetime')} AS dropoff_datetime,
         {_ID.format('PUlocationID')} AS PULocationID, {_ID.format('DOlocationID')} AS DOLocationID,
         CAST(NULL AS DOUBLE) AS total_amount
  FROM fhv_trips
  UNION ALL
  SELECT 'fhvhv', source_file, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
         CAST(NULL AS DOUBLE) FROM fhvhv_trips
  UNION ALL
  SELECT 'green', source_file, {_TS.format('lpep_pickup_datetime')},
         {_TS.format('lpep_dropoff_datetime')}, PULocationID, DOLocationID, total_amount
  FROM green_trips
  UNION ALL
  SELECT 'yellow', source_file, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
         DOLocationID, total_amount FROM yellow_trips
"""

TRIPS_PER_FILE_SQL = f"""
SELECT source_file, {_FEED} AS feed, {_YEAR} AS year, {_MONTH} AS month, count(*) AS rows
FROM (SELECT source_file FROM fhv_trips UNION ALL SELECT source_file FROM fhvhv_trips
      UNION ALL SELECT source_file FROM green_trips UNION ALL SELECT source_file FROM yellow_trips)
GROUP BY source_file
"""


def late_rows_report(trips: DataFrame) -> DataFrame:
    """Per monthly file: rows, pickups before the file's month, at or after the next month, and missing."""
    start, end = file_month_start("source_file"), file_month_end("source_file")
    pickup = F.col("pickup_datetime")
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(pickup < start).alias("earlier"),
        count_if(pickup >= end).alias("later"),
        count_if(pickup.isNull()).alias("missing"),
    )


_MONTH_START = f"make_timestamp({_YEAR}, {_MONTH}, 1, 0, 0, 0)"

LATE_ROWS_REPORT_SQL = f"""
SELECT source_file, count(*) AS rows,
       CAST(count_if(pickup_datetime < {_MONTH_START}) AS BIGINT) AS earlier,
       CAST(count_if(pickup_datetime >= {_MONTH_START} + INTERVAL 1 MONTH) AS BIGINT) AS later,
       CAST(count_if(pickup_datetime IS NULL) AS BIGINT) AS missing
FROM ({CANONICAL_SQL}) GROUP BY source_file
"""


def _canonical(df: DataFrame) -> list:
    """Row values as compared by grouping: -0.0 as 0.0 and every NaN as the same NaN."""
    out = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype in ("double", "float"):
            c = F.when(F.isnan(c), F.lit(float("nan")).cast(dtype)).otherwise(c + F.lit(0.0).cast(dtype))
        out.append(c)
    return out


def row_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``__fp``, two independent hashes of the whole row (NULL, NaN and -0.0 made canonical)."""
    values = _canonical(df)
    tagged = [F.struct(F.lit(i), v.isNull(), v) for i, v in enumerate(values)]
    return df.withColumn("__fp", F.struct(F.xxhash64(*tagged).alias("a"), F.hash(*tagged).alias("b")))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, extra copies and the number of rows that occur more than once.

    Two rows are copies when every column is equal, NULL equal to NULL and
    NaN equal to NaN.  Rows are first counted per 96-bit fingerprint, which
    shuffles a few bytes for each distinct row.  A fingerprint seen once is a
    row seen once; only the rows behind the others (the copies, plus any rare
    collision) are grouped again on every column, so the answer is exact.
    """
    names = list(tables)
    spark = tables[names[0]].sparkSession
    fps = None
    for name in names:
        part = row_fingerprint(tables[name]).select(F.lit(name).alias("__table"), "__fp")
        fps = part if fps is None else fps.unionByName(part)
    per_fp = fps.groupBy("__table", "__fp").agg(F.count(F.lit(1)).alias("__n"))
    observation = Observation()
    counted = per_fp.observe(
        observation,
        *[count_if((F.col("__table") == F.lit(n)) & (F.col("__n") == 1)).alias(f"t{i}") for i, n in enumerate(names)],
    )
    folder = f"{checkpoint_root(spark)}/tripline/copies-{uuid.uuid4().hex[:12]}"
    counted.where(F.col("__n") > 1).select("__table", "__fp").write.parquet(folder)
    metrics = observed(observation, [f"t{i}" for i in range(len(names))])
    singles = {n: metrics[f"t{i}"] for i, n in enumerate(names)}
    repeated = spark.read.parquet(folder)
    parts = []
    for name in names:
        wanted = repeated.where(F.col("__table") == F.lit(name)).select("__fp")
        candidates = row_fingerprint(tables[name]).join(wanted, "__fp", "left_semi").drop("__fp")
        copies = candidates.groupBy(*candidates.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            copies.agg(
                F.lit(name).alias("table_name"),
                (F.lit(singles[name]) + F.coalesce(F.sum("__n"), F.lit(0))).cast("long").alias("rows"),
                (F.lit(singles[name]) + F.count(F.lit(1))).cast("long").alias("distinct_rows"),
                F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("extra_copies"),
                count_if(F.col("__n") > 1).alias("repeated_groups"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n - 1) AS BIGINT) AS extra_copies, CAST(count_if(n > 1) AS BIGINT) AS repeated_groups
FROM (SELECT t, count(*) AS n FROM {table} t GROUP BY t)"""
    for table in ("fhv_trips", "fhvhv_trips", "green_trips", "yellow_trips")
)

DUPLICATE_ROWS_REPORT_TABLES = ("fhv_trips", "fhvhv_trips", "green_trips", "yellow_trips")


def daily_trip_volume_by_feed(trips: DataFrame) -> DataFrame:
    """Trips per feed and pickup day; a NULL pickup is a NULL day."""
    return trips.groupBy("feed", to_day("pickup_datetime").alias("pickup_day")).agg(
        F.count(F.lit(1)).alias("trips")
    )


DAILY_TRIP_VOLUME_BY_FEED_SQL = f"""
SELECT feed, CAST(pickup_datetime AS DATE) AS pickup_day, count(*) AS trips
FROM ({CANONICAL_SQL}) GROUP BY 1, 2
"""


def hourly_pickup_profile(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone id and hour of day over the given feeds together."""
    return trips.groupBy(
        "PULocationID", F.hour("pickup_datetime").alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("trips"))


HOURLY_PICKUP_PROFILE_SQL = f"""
SELECT PULocationID, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips
FROM ({CANONICAL_SQL}) WHERE feed IN ('green', 'yellow') GROUP BY 1, 2
"""


def busiest_dropoff_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per dropoff zone id with borough and name, busiest first, ties by id."""
    joined = join_zone(trips.select("DOLocationID"), zones, "DOLocationID")
    counted = joined.groupBy("DOLocationID", "Borough", "Zone").agg(F.count(F.lit(1)).alias("trips"))
    return counted.orderBy(F.col("trips").desc(), F.col("DOLocationID").asc())


BUSIEST_DROPOFF_ZONES_SQL = f"""
SELECT t.DOLocationID, z.Borough, z.Zone, count(*) AS trips
FROM ({CANONICAL_SQL}) t JOIN zones z ON t.DOLocationID = z.LocationID
GROUP BY 1, 2, 3 ORDER BY trips DESC, t.DOLocationID ASC
"""


def _with_zone_flags(trips: DataFrame, zones: DataFrame) -> DataFrame:
    flagged = zone_membership(trips, zones, "PULocationID", "pu_known")
    return zone_membership(flagged, zones, "DOLocationID", "do_known")


def trip_quality_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per monthly file, rows breaking each validity rule; a row may break several."""
    flagged = _with_zone_flags(trips, zones)
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    duration = duration_seconds(pickup, dropoff)
    unknown = (F.col("PULocationID").isNotNull() & ~F.col("pu_known")) | (
        F.col("DOLocationID").isNotNull() & ~F.col("do_known")
    )
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(pickup.isNull() | dropoff.isNull()).alias("missing_time"),
        count_if(dropoff < pickup).alias("negative_duration"),
        count_if(dropoff == pickup).alias("zero_duration"),
        count_if(duration > 86400).alias("over_day"),
        count_if(unknown).alias("unknown_zone"),
        count_if(F.col("total_amount") < 0).alias("negative_total"),
    )


TRIP_QUALITY_COUNTS_SQL = f"""
SELECT source_file, count(*) AS rows,
  CAST(count_if(pickup_datetime IS NULL OR dropoff_datetime IS NULL) AS BIGINT) AS missing_time,
  CAST(count_if(dropoff_datetime < pickup_datetime) AS BIGINT) AS negative_duration,
  CAST(count_if(dropoff_datetime = pickup_datetime) AS BIGINT) AS zero_duration,
  CAST(count_if(epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000 > 86400)
       AS BIGINT) AS over_day,
  CAST(count_if((PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM zones))
             OR (DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM zones)))
       AS BIGINT) AS unknown_zone,
  CAST(count_if(coalesce(total_amount < 0, false)) AS BIGINT) AS negative_total
FROM ({CANONICAL_SQL}) GROUP BY source_file
"""


def _every_feed(counts: DataFrame) -> DataFrame:
    """``counts`` with a row for each feed; one without trips has counts of 0."""
    feeds = counts.sparkSession.createDataFrame([(feed,) for feed in sorted(FEEDS)], "feed string")
    return feeds.join(counts, "feed", "left").fillna(0)


def unknown_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per feed: all trips, and trips whose pickup, dropoff or both ids are missing or unknown."""
    flagged = _with_zone_flags(trips, zones)
    pu_bad = ~F.col("pu_known")
    do_bad = ~F.col("do_known")
    return _every_feed(flagged.groupBy("feed").agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(pu_bad).alias("unmatched_pickup"),
        count_if(do_bad).alias("unmatched_dropoff"),
        count_if(pu_bad & do_bad).alias("unmatched_both"),
    ))


UNKNOWN_ZONE_TRIPS_SQL = f"""
WITH t AS (
  SELECT feed,
         PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM zones) AS pu_bad,
         DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM zones) AS do_bad
  FROM ({CANONICAL_SQL}))
SELECT feed, count(*) AS trips, CAST(count_if(pu_bad) AS BIGINT) AS unmatched_pickup,
       CAST(count_if(do_bad) AS BIGINT) AS unmatched_dropoff,
       CAST(count_if(pu_bad AND do_bad) AS BIGINT) AS unmatched_both
FROM t GROUP BY feed
"""


def revenue_by_payment_type_month(trips: DataFrame) -> DataFrame:
    """Trips and sums of fare, tip and total per feed, file month and payment type."""
    return trips.groupBy("feed", "month", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("total_amount").alias("total_amount_total"),
    )


REVENUE_BY_PAYMENT_TYPE_MONTH_SQL = f"""
SELECT feed, {_MONTH} AS month, payment_type, count(*) AS trips, sum(fare_amount) AS fare_total,
       sum(tip_amount) AS tip_total, sum(total_amount) AS total_amount_total
FROM (SELECT 'green' AS feed, source_file, payment_type, fare_amount, tip_amount, total_amount
      FROM green_trips
      UNION ALL
      SELECT 'yellow', source_file, payment_type, fare_amount, tip_amount, total_amount
      FROM yellow_trips)
GROUP BY 1, 2, 3
"""


def airport_trips_by_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per feed and file month: trips, and trips starting, ending or touching an airport zone."""
    airports = F.col("service_zone") == F.lit("Airports")
    flagged = zone_membership(trips, zones, "PULocationID", "pu_airport", where=airports)
    flagged = zone_membership(flagged, zones, "DOLocationID", "do_airport", where=airports)
    return flagged.groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        count_if(F.col("pu_airport")).alias("airport_pickups"),
        count_if(F.col("do_airport")).alias("airport_dropoffs"),
        count_if(F.col("pu_airport") | F.col("do_airport")).alias("airport_any"),
    )


AIRPORT_TRIPS_BY_MONTH_SQL = f"""
WITH a AS (SELECT LocationID FROM zones WHERE service_zone = 'Airports'),
t AS (
  SELECT feed, {_MONTH} AS month,
         coalesce(PULocationID IN (SELECT LocationID FROM a), false) AS pu_air,
         coalesce(DOLocationID IN (SELECT LocationID FROM a), false) AS do_air
  FROM ({CANONICAL_SQL}) WHERE feed <> 'fhv')
SELECT feed, month, count(*) AS trips, CAST(count_if(pu_air) AS BIGINT) AS airport_pickups,
       CAST(count_if(do_air) AS BIGINT) AS airport_dropoffs,
       CAST(count_if(pu_air OR do_air) AS BIGINT) AS airport_any
FROM t GROUP BY 1, 2
"""


def pickup_time_span(trips: DataFrame) -> DataFrame:
    """Per feed: earliest and latest non-NULL pickup, clock faults included, and all rows."""
    return _every_feed(trips.groupBy("feed").agg(
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        F.count(F.lit(1)).alias("rows"),
    ))


PICKUP_TIME_SPAN_SQL = f"""
SELECT feed, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS rows
FROM ({CANONICAL_SQL}) GROUP BY feed
"""


def zone_pair_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per feed and (pickup, dropoff) zone id pair; NULL ids and unknown ids are kept."""
    return trips.groupBy("feed", "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )


ZONE_PAIR_TRIP_COUNTS_SQL = """
SELECT feed, PULocationID, DOLocationID, count(*) AS trips
FROM (SELECT 'green' AS feed, PULocationID, DOLocationID FROM green_trips
      UNION ALL SELECT 'yellow', PULocationID, DOLocationID FROM yellow_trips)
GROUP BY 1, 2, 3
"""


def zone_labels(zones: DataFrame) -> DataFrame:
    """Every zone with its ``Borough/Zone`` label, NULL parts skipped."""
    return zones.select("LocationID", zone_label("Borough", "Zone").alias("label"))


ZONE_LABELS_SQL = """
SELECT LocationID, concat(Borough, '/', Zone) AS label FROM zones
"""
