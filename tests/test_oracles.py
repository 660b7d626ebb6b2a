"""Every query with a SQL statement of its result gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, data_root, duck
from tripline.jobs import analytics, pipelines
from tripline.plans import fhv, fhvhv, green, ingest, reports, warehouse, yellow

CASES = {
    "busiest_pickup_zones": (analytics.busiest_pickup_zones, fhvhv.BUSIEST_PICKUP_ZONES_SQL, True),
    "trips_within_range": (analytics.trips_within_range, green.TRIPS_WITHIN_RANGE_SQL, False),
    "max_distance_by_day": (analytics.max_distance_by_day, green.MAX_DISTANCE_BY_DAY_SQL, False),
    "trips_by_passenger_count": (analytics.trips_by_passenger_count, green.TRIPS_BY_PASSENGER_COUNT_SQL, False),
    "top_tip_routes": (analytics.top_tip_routes, green.TOP_TIP_ROUTES_SQL, True),
    "max_tip_by_pickup_zone": (analytics.max_tip_by_pickup_zone, green.MAX_TIP_BY_PICKUP_ZONE_SQL, False),
    "trips_by_borough_pair": (analytics.trips_by_borough_pair, green.TRIPS_BY_BOROUGH_PAIR_SQL, False),
    "earliest_trips": (analytics.earliest_trips, yellow.EARLIEST_TRIPS_SQL, True),
    "pickup_time_bounds": (analytics.pickup_time_bounds, yellow.PICKUP_TIME_BOUNDS_SQL, False),
    "missing_passenger_counts": (analytics.missing_passenger_counts, yellow.MISSING_PASSENGER_COUNTS_SQL, False),
    "pickups_in_range": (analytics.pickups_in_range, fhvhv.PICKUPS_IN_RANGE_SQL, False),
    "longest_trip": (analytics.longest_trip, fhvhv.LONGEST_TRIP_SQL, False),
    "trip_duration_hours": (analytics.trip_duration_hours, fhvhv.TRIP_DURATION_HOURS_SQL, False),
    "trips_without_locations": (analytics.trips_without_locations, fhv.TRIPS_WITHOUT_LOCATIONS_SQL, False),
    "distinct_base_pairs": (analytics.distinct_base_pairs, fhv.DISTINCT_BASE_PAIRS_SQL, False),
    "active_bases_per_month": (analytics.active_bases_per_month, fhv.ACTIVE_BASES_PER_MONTH_SQL, False),
    "monthly_trips_per_base": (analytics.monthly_trips_per_base, fhv.MONTHLY_TRIPS_PER_BASE_SQL, False),
    "shared_ride_counts_by_base": (analytics.shared_ride_counts_by_base, fhv.SHARED_RIDE_COUNTS_BY_BASE_SQL, False),
    "base_affiliation_mismatch": (analytics.base_affiliation_mismatch, fhv.BASE_AFFILIATION_MISMATCH_SQL, False),
    "top_dispatching_bases": (analytics.top_dispatching_bases, fhv.TOP_DISPATCHING_BASES_SQL, True),
    "derive_trip_columns": (analytics.derive_trip_columns, fhv.DERIVE_TRIP_COLUMNS_SQL, False),
    "fhv_to_zone_names": (analytics.fhv_to_zone_names, fhv.FHV_TO_ZONE_NAMES_SQL, False),
    "active_affiliated_bases": (pipelines.active_affiliated_bases, fhv.ACTIVE_AFFILIATED_BASES_SQL, False),
    "trips_for_bases": (pipelines.trips_for_bases, fhv.TRIPS_FOR_BASES_SQL, False),
    "trips_per_file": (analytics.trips_per_file, reports.TRIPS_PER_FILE_SQL, False),
    "late_rows_report": (analytics.late_rows_report, reports.LATE_ROWS_REPORT_SQL, False),
    "duplicate_rows_report": (analytics.duplicate_rows_report, reports.DUPLICATE_ROWS_REPORT_SQL, False),
    "daily_trip_volume_by_feed": (analytics.daily_trip_volume_by_feed, reports.DAILY_TRIP_VOLUME_BY_FEED_SQL, False),
    "hourly_pickup_profile": (analytics.hourly_pickup_profile, reports.HOURLY_PICKUP_PROFILE_SQL, False),
    "busiest_dropoff_zones": (analytics.busiest_dropoff_zones, reports.BUSIEST_DROPOFF_ZONES_SQL, True),
    "trip_quality_counts": (analytics.trip_quality_counts, reports.TRIP_QUALITY_COUNTS_SQL, False),
    "unknown_zone_trips": (analytics.unknown_zone_trips, reports.UNKNOWN_ZONE_TRIPS_SQL, False),
    "revenue_by_payment_type_month": (
        analytics.revenue_by_payment_type_month, reports.REVENUE_BY_PAYMENT_TYPE_MONTH_SQL, False),
    "airport_trips_by_month": (analytics.airport_trips_by_month, reports.AIRPORT_TRIPS_BY_MONTH_SQL, False),
    "pickup_time_span": (analytics.pickup_time_span, reports.PICKUP_TIME_SPAN_SQL, False),
    "zone_pair_trip_counts": (analytics.zone_pair_trip_counts, reports.ZONE_PAIR_TRIP_COUNTS_SQL, False),
    "zone_labels": (analytics.zone_labels, reports.ZONE_LABELS_SQL, False),
    "base_daily_activity": (analytics.base_daily_activity, fhv.BASE_DAILY_ACTIVITY_SQL, False),
    "zone_day_pickups": (pipelines.zone_day_pickups, yellow.ZONE_DAY_PICKUPS_SQL, False),
    "quarantine_bad_trips": (pipelines.quarantine_bad_trips, yellow.QUARANTINE_SQL, False),
    "ingest_green_month_to_lake": (pipelines.ingest_green_month_to_lake, ingest.INGEST_GREEN_MONTH_SQL, False),
    "ingest_fhv_month_to_lake_csv": (
        pipelines.ingest_fhv_month_to_lake_csv, ingest.INGEST_FHV_MONTH_CSV_SQL, False),
    "backfill_fhv_year": (pipelines.backfill_fhv_year, ingest.BACKFILL_FHV_YEAR_SQL, False),
    "archive_raw_year": (pipelines.archive_raw_year, ingest.ARCHIVE_ROW_COUNTS_SQL, False),
    "load_yellow_month_to_warehouse": (
        pipelines.load_yellow_month_to_warehouse, warehouse.LOAD_YELLOW_MONTH_SQL, False),
    "reload_month_replace": (pipelines.reload_month_replace, warehouse.RELOAD_MONTHS_SQL, False),
    "unify_feeds_to_rides": (pipelines.unify_feeds_to_rides, warehouse.CANONICAL_RIDES_SQL, False),
    "repartition_fhvhv_to_parquet": (pipelines.repartition_fhvhv_to_parquet, warehouse.FHVHV_ROWS_SQL, False),
    "fhv_external_table_parquet": (pipelines.fhv_external_table_parquet, warehouse.FHV_ROWS_AND_BASES_SQL, False),
    "materialize_fhv_plain": (pipelines.materialize_fhv_plain, warehouse.FHV_PLAIN_SQL, False),
    "materialize_fhv_typed": (pipelines.materialize_fhv_typed, warehouse.FHV_TYPED_SQL, False),
    "partition_fhv_by_pickup_day": (pipelines.partition_fhv_by_pickup_day, warehouse.FHV_BY_PICKUP_DAY_SQL, False),
    "partition_fhv_by_dropoff_day": (
        pipelines.partition_fhv_by_dropoff_day, warehouse.FHV_BY_DROPOFF_DAY_SQL, False),
}

# The small folder of odd rows (NULLs, repeated rows and keys) and a regular scale.
SCALES = ("odd", "sf0.01")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)
