"""Jobs for the trip questions and reports over the stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import aggregates
from tripline.plans import fhv as fhv_plans
from tripline.plans import capacity, fares, forecast, models, zone_flow
from tripline.plans import fhvhv as fhvhv_plans
from tripline.plans import green as green_plans
from tripline.plans import reports
from tripline.plans import yellow as yellow_plans
from tripline.plans.trips import load_feeds
from tripline.session import checkpoint_root, configure, run_folder
from tripline.sources.files import read_table

log = logging.getLogger(__name__)

ALL_FEEDS = ("fhv", "fhvhv", "green", "yellow")
TRIP_TABLES = ("fhv_trips", "fhvhv_trips", "green_trips", "yellow_trips")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


# Green trips.
def trips_within_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips that start and end between 15 and 16 January 2019, both midnights included."""
    return green_plans.trips_within_range(_t(spark, data_dir, "green_trips"))


def max_distance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest green trip distance on 10, 15, 18 and 28 January 2019."""
    return green_plans.max_distance_by_day(_t(spark, data_dir, "green_trips"))


def trips_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips on 1 January 2019 per passenger count, missing counts as their own group."""
    return green_plans.trips_by_passenger_count(_t(spark, data_dir, "green_trips"))


def top_tip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest green tip from the zone named Quarry Terrace to each dropoff zone name, top 100."""
    return green_plans.top_tip_routes(_t(spark, data_dir, "green_trips"), _t(spark, data_dir, "zones"))


def labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 100 green trips with both zones known, with times, total and Borough/Zone labels."""
    return green_plans.labelled_trips(_t(spark, data_dir, "green_trips"), _t(spark, data_dir, "zones"))


def max_tip_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and the largest and smallest green tip per pickup zone id."""
    return green_plans.max_tip_by_pickup_zone(_t(spark, data_dir, "green_trips"))


def trips_by_borough_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips per pickup and dropoff borough."""
    return green_plans.trips_by_borough_pair(
        _t(spark, data_dir, "green_trips"), _t(spark, data_dir, "zones")
    )


# Yellow trips.
def earliest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 earliest yellow pickups strictly inside 15 January 2019, all columns."""
    return yellow_plans.earliest_trips(_t(spark, data_dir, "yellow_trips"))


def trips_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 100 yellow trips picked up between 15 and 16 January 2019, both midnights included."""
    return yellow_plans.trips_in_range(_t(spark, data_dir, "yellow_trips"))


def pickup_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last yellow pickup between 15 and 16 January 2019, both midnights included."""
    return yellow_plans.pickup_time_bounds(_t(spark, data_dir, "yellow_trips"))


def missing_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yellow file, missing and zero passenger counts before and after a zero fill."""
    return yellow_plans.missing_passenger_counts(_t(spark, data_dir, "yellow_trips"))


def approx_duration_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile yellow trip duration per pickup borough."""
    return yellow_plans.duration_quantiles_by_borough(
        _t(spark, data_dir, "yellow_trips"), _t(spark, data_dir, "zones")
    )


# High-volume for-hire trips.
def pickups_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume pickups between 15 and 16 June 2021, both midnights included."""
    return fhvhv_plans.pickups_in_range(_t(spark, data_dir, "fhvhv_trips"))


def longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest high-volume trip in whole seconds and whole hours."""
    return fhvhv_plans.longest_trip(_t(spark, data_dir, "fhvhv_trips"))


def trip_duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume trips per duration in whole hours."""
    return fhvhv_plans.trip_duration_hours(_t(spark, data_dir, "fhvhv_trips"))


def busiest_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume trips per pickup zone with its name, busiest first."""
    return fhvhv_plans.busiest_pickup_zones(
        _t(spark, data_dir, "fhvhv_trips"), _t(spark, data_dir, "zones")
    )


# For-hire trips.
def trips_without_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips with neither a pickup nor a dropoff zone id."""
    return fhv_plans.trips_without_locations(_t(spark, data_dir, "fhv_trips"))


def distinct_base_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (dispatching, affiliated) base pairs of for-hire trips as stored."""
    return fhv_plans.distinct_base_pairs(_t(spark, data_dir, "fhv_trips"))


def active_bases_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct dispatching bases per for-hire file month, normalised and as stored."""
    return fhv_plans.active_bases_per_month(_t(spark, data_dir, "fhv_trips"))


def approx_distinct_bases_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct normalised dispatching bases per for-hire file month."""
    return fhv_plans.approx_distinct_bases_per_month(_t(spark, data_dir, "fhv_trips"))


def monthly_trips_per_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per normalised dispatching base and file month."""
    return fhv_plans.monthly_trips_per_base(_t(spark, data_dir, "fhv_trips"))


def shared_ride_counts_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips and shared-ride requests per normalised dispatching base."""
    return fhv_plans.shared_ride_counts_by_base(_t(spark, data_dir, "fhv_trips"))


def base_affiliation_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per dispatching base by how their affiliated base relates to it."""
    return fhv_plans.base_affiliation_mismatch(_t(spark, data_dir, "fhv_trips"))


def top_dispatching_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 normalised dispatching bases with most for-hire trips."""
    return fhv_plans.top_dispatching_bases(_t(spark, data_dir, "fhv_trips"))


def derive_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw for-hire trips with parsed times and durations, also registered as a session view."""
    return fhv_plans.derive_trip_columns(_t(spark, data_dir, "fhv_trips"))


def fhv_to_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every for-hire trip with whole-number zone ids and Borough/Zone labels."""
    return fhv_plans.fhv_to_zone_names(_t(spark, data_dir, "fhv_trips"), _t(spark, data_dir, "zones"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, types and row count of the for-hire table."""
    return aggregates.table_profile(_t(spark, data_dir, "fhv_trips"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 100 rows of the raw for-hire table."""
    return _t(spark, data_dir, "fhv_trips").limit(100)


# Reports across feeds.
def trips_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every monthly file of every feed."""
    return reports.trips_per_file([_t(spark, data_dir, t) for t in TRIP_TABLES])


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, rows picked up before or after the file's month, and missing pickups."""
    configure(spark)
    return reports.late_rows_report(load_feeds(spark, data_dir, ALL_FEEDS))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip table, exact repeated rows."""
    return reports.duplicate_rows_report({t: _t(spark, data_dir, t) for t in TRIP_TABLES})


def daily_trip_volume_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per feed and pickup day."""
    configure(spark)
    return reports.daily_trip_volume_by_feed(load_feeds(spark, data_dir, ALL_FEEDS))


def hourly_pickup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow trips per pickup zone and hour of day."""
    configure(spark)
    return reports.hourly_pickup_profile(load_feeds(spark, data_dir, ("green", "yellow")))


def busiest_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of all feeds per dropoff zone with borough and name, busiest first."""
    configure(spark)
    return reports.busiest_dropoff_zones(
        load_feeds(spark, data_dir, ALL_FEEDS), _t(spark, data_dir, "zones")
    )


def trip_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, rows breaking each basic validity rule."""
    configure(spark)
    return reports.trip_quality_counts(
        load_feeds(spark, data_dir, ALL_FEEDS), _t(spark, data_dir, "zones")
    )


def unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, trips whose pickup, dropoff or both zone ids are missing or unknown."""
    configure(spark)
    return reports.unknown_zone_trips(
        load_feeds(spark, data_dir, ALL_FEEDS), _t(spark, data_dir, "zones")
    )


def revenue_by_payment_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow fares, tips and totals per feed, file month and payment type."""
    configure(spark)
    return reports.revenue_by_payment_type_month(load_feeds(spark, data_dir, ("green", "yellow")))


def airport_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips starting, ending or touching an airport zone per feed and file month."""
    configure(spark)
    return reports.airport_trips_by_month(
        load_feeds(spark, data_dir, ("fhvhv", "green", "yellow")), _t(spark, data_dir, "zones")
    )


def pickup_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest pickup and all rows per feed."""
    configure(spark)
    return reports.pickup_time_span(load_feeds(spark, data_dir, ALL_FEEDS))


def zone_pair_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow trips per feed and pickup-dropoff zone id pair."""
    configure(spark)
    return reports.zone_pair_trip_counts(load_feeds(spark, data_dir, ("green", "yellow")))


def zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough/Zone label of every zone."""
    return reports.zone_labels(_t(spark, data_dir, "zones"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones over green and yellow trips."""
    configure(spark)
    checkpoint_root(spark)
    trips = _t(spark, data_dir, "green_trips").select("PULocationID", "DOLocationID").unionByName(
        _t(spark, data_dir, "yellow_trips").select("PULocationID", "DOLocationID")
    )
    return zone_flow.zone_flow_rank(trips, _t(spark, data_dir, "zones"))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the yellow trip duration model and score the held-out months."""
    return models.trip_duration_model(_t(spark, data_dir, "yellow_trips"))


def tip_given_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the card-tip model on green and yellow trips and score the held-out months."""
    return models.tip_given_model(_t(spark, data_dir, "green_trips"), _t(spark, data_dir, "yellow_trips"))


def base_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per normalised dispatching base and pickup day."""
    return fhv_plans.base_daily_activity(_t(spark, data_dir, "fhv_trips"))


def zone_pair_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile yellow duration per zone id pair."""
    return yellow_plans.zone_pair_duration_percentiles(_t(spark, data_dir, "yellow_trips"))


# Cars and capacity.
def fleet_size_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most trips each for-hire base had under way at one moment, and when."""
    return capacity.fleet_size_by_base({feed: _t(spark, data_dir, f"{feed}_trips") for feed in ("fhv", "fhvhv")})


def shareable_trips_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rides per zone pair that pooling trips within five minutes could have saved."""
    return capacity.shareable_trips_by_route(_t(spark, data_dir, "yellow_trips"))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow pickups per zone and hour of November and December 2019, beside a forecast from the months before."""
    return forecast.zone_demand_forecast(_t(spark, data_dir, "yellow_trips"), _t(spark, data_dir, "zones"))


def fare_per_mile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi trips with an unusual fare per mile for their route; their number per month is logged."""
    found = fares.fare_per_mile_outliers({feed: _t(spark, data_dir, f"{feed}_trips") for feed in ("green", "yellow")})
    folder = run_folder(spark, "fare-outliers")
    found.write.parquet(folder)
    listed = spark.read.schema(found.schema).parquet(folder)
    for row in fares.outliers_per_month(listed).orderBy("feed", "year", "month").collect():
        log.info("%s %s-%s: %s trips with an unusual fare", *row)
    return listed
