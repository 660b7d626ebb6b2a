"""The learned models beat a constant guess on held-out months of rows built here with a real signal."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripline.plans.models import tip_given_model, trip_duration_model


def made_up_yellow(spark, n=4000, seed=7):
    """Made-up yellow trips whose duration grows with the zone pair and whose tip depends on the fare."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        month = 1 + i % 12
        pu, do = rng.randint(1, 10), rng.randint(1, 10)
        start = datetime(2019, month, 1 + rng.randint(0, 26), rng.randint(0, 23), rng.randint(0, 59))
        seconds = 120 * (abs(pu - do) + 1) + rng.randint(0, 60)
        fare = float(rng.randint(3, 60))
        tip = round(fare * 0.2, 2) if fare > 20 else 0.0
        rows.append((
            2, start, start + timedelta(seconds=seconds), 1.0, float(abs(pu - do) + 1), 1.0, "N", pu, do, 1,
            fare, 0.5, 0.5, tip, 0.0, 0.3, fare + tip + 1.3, 2.5, None,
            f"yellow_tripdata_2019-{month:02d}.parquet",
        ))
    schema = (
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
        "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge double, airport_fee double, source_file string"
    )
    return spark.createDataFrame(rows, schema)


def made_up_green(spark):
    schema = (
        "PULocationID bigint, DOLocationID bigint, lpep_pickup_datetime string, trip_distance double, "
        "fare_amount double, tip_amount double, payment_type bigint, source_file string"
    )
    return spark.createDataFrame([], schema)


def test_duration_model_beats_the_mean(spark):
    yellow = made_up_yellow(spark)
    zones = spark.createDataFrame([(i, f"B{i % 3}", f"Z{i}", None) for i in range(1, 11)],
                                  "LocationID bigint, Borough string, Zone string, service_zone string")
    result = trip_duration_model(yellow).collect()
    assert sorted(r["month"] for r in result) == [10, 11, 12]
    for r in result:
        assert r["rmse_seconds"] < 0.5 * r["baseline_rmse_seconds"]


def test_tip_model_beats_the_majority(spark):
    result = tip_given_model(made_up_green(spark), made_up_yellow(spark)).collect()
    assert sorted(r["month"] for r in result) == [10, 11, 12]
    for r in result:
        assert r["accuracy"] > r["majority_accuracy"] + 0.1


def test_tip_model_scores_trips_with_missing_fields(spark):
    trips = made_up_yellow(spark)
    fields = ["PULocationID", "DOLocationID", "trip_distance", "fare_amount", "tpep_pickup_datetime"]
    gaps = {c: F.when(F.pmod(F.xxhash64(*trips.columns), F.lit(20)) != k, F.col(c)) for k, c in enumerate(fields)}
    gaps["trip_distance"] = F.when(F.col("RatecodeID").isNotNull() & (F.col("fare_amount") == 30), float("nan")).otherwise(gaps["trip_distance"])
    result = tip_given_model(made_up_green(spark), trips.withColumns(gaps)).collect()
    assert sum(r["trips"] for r in result) == trips.where(F.substring("source_file", 22, 2).isin("10", "11", "12")).count() == 999
