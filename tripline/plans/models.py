"""Learned trip models, trained and scored with Spark MLlib.

Both models train on the earlier file months and are scored on held-out
later months, so the reported figures measure prediction of trips the model
has not seen.  The model rows are read once and kept (memory, spilling to
disk) for the several passes of fitting and scoring.  Features are one-hot zones and calendar fields plus numeric
trip fields; MLlib fits them with distributed passes over the data, so the
training set never has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions import duration_seconds, file_month, parse_timestamp
from tripline.session import run_folder

HELD_OUT_MONTHS = (10, 11, 12)

# Zone ids and calendar fields, one-hot encoded; unseen values fall into a spare slot.
CATEGORICAL = ("pu", "do", "hour", "weekday")


def feature_stages(numeric: Sequence[str] = (), categorical: Sequence[str] = CATEGORICAL) -> list:
    """One-hot encoding of the categorical fields, then one feature vector."""
    encoder = OneHotEncoder(
        inputCols=list(categorical),
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
        dropLast=False,
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + list(numeric),
        outputCol="features",
        handleInvalid="skip",
    )
    return [encoder, assembler]


def with_calendar(df: DataFrame, ts: str) -> DataFrame:
    """Add the pickup hour (0-23) and weekday (0 = Sunday) as model fields."""
    return df.withColumns(
        {"hour": F.hour(ts).cast("double"), "weekday": (F.dayofweek(ts) - 1).cast("double")}
    )


def settled(metrics: DataFrame) -> DataFrame:
    """Compute a small per-month metrics frame now, so the cached examples can be released.

    The result has one row per held-out month; only these rows reach the driver.
    """
    return metrics.sparkSession.createDataFrame(metrics.collect(), metrics.schema)


def split_months(examples: DataFrame, held_out: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """Training rows (other months) and test rows (held-out file months)."""
    test = F.col("month").isin(list(held_out))
    return examples.where(~test), examples.where(test)


def duration_examples(yellow: DataFrame) -> DataFrame:
    """Every yellow trip that has a duration, as a model row.

    The label is the duration in seconds, whatever its length or sign.  Zones
    are numbered from 1; a missing zone id is 0.
    """
    pickup, dropoff = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    rows = yellow.select(
        F.coalesce(F.col("PULocationID") + 1, F.lit(0)).cast("double").alias("pu"),
        F.coalesce(F.col("DOLocationID") + 1, F.lit(0)).cast("double").alias("do"),
        pickup,
        duration_seconds(pickup, dropoff).cast("double").alias("label"),
        file_month("source_file").alias("month"),
    )
    return with_calendar(rows.where(F.col("label").isNotNull()), pickup)


# Training trips a zone or zone pair needs before its own mean outweighs the wider mean.
SMOOTHING_TRIPS = 50.0


def with_zone_means(rows: DataFrame, train: DataFrame, k: float = SMOOTHING_TRIPS,
                    leave_one_out: bool = False) -> DataFrame:
    """Add smoothed training mean durations of the row's pickup zone, dropoff zone and zone pair.

    Means come from training rows only and are shrunk toward the wider mean
    (all trips for a zone, the pickup zone for a pair) in proportion to how
    few training trips back them, so a rarely seen pair cannot carry noise
    into the model.  Each table has at most one row per zone or zone pair
    and is joined to the rows as a lookup.  When ``rows`` are the training
    rows themselves, ``leave_one_out`` takes each row's own duration out of
    its means, so the model never learns from a feature that contains its label.
    """
    overall = F.lit(train.agg(F.avg("label").alias("m")).first()["m"]).cast("double")
    shrink = F.lit(k)

    def stats(keys, name):
        return train.groupBy(*keys).agg(
            F.sum("label").alias(f"{name}_sum"), F.count(F.lit(1)).cast("double").alias(f"{name}_n")
        )

    out = (
        rows.join(stats(["pu"], "pu"), "pu", "left")
        .join(stats(["do"], "do"), "do", "left")
        .join(stats(["pu", "do"], "pair"), ["pu", "do"], "left")
        .fillna(0.0, subset=["pu_sum", "pu_n", "do_sum", "do_n", "pair_sum", "pair_n"])
    )
    if leave_one_out:
        out = out.withColumns(
            {
                **{f"{n}_sum": F.col(f"{n}_sum") - F.col("label") for n in ("pu", "do", "pair")},
                **{f"{n}_n": F.col(f"{n}_n") - F.lit(1.0) for n in ("pu", "do", "pair")},
            }
        )
    pu_mean = (F.col("pu_sum") + shrink * overall) / (F.col("pu_n") + shrink)
    do_mean = (F.col("do_sum") + shrink * overall) / (F.col("do_n") + shrink)
    out = out.withColumns({"pu_mean": pu_mean, "do_mean": do_mean})
    pair_mean = (F.col("pair_sum") + shrink * F.col("pu_mean")) / (F.col("pair_n") + shrink)
    return out.withColumn("pair_mean", pair_mean).drop(
        "pu_sum", "pu_n", "do_sum", "do_n", "pair_sum", "pair_n"
    )


DURATION_NUMERIC = ("pair_mean", "pu_mean", "do_mean")


def fit_duration_model(train: DataFrame) -> PipelineModel:
    """Linear regression of duration on smoothed zone and zone-pair means and one-hot hour and weekday.

    Zones enter through their smoothed means rather than one column per
    zone, which keeps the model small and stops it fitting noise of rarely
    seen zones.
    """
    stages = feature_stages(DURATION_NUMERIC, ("hour", "weekday")) + [LinearRegression(regParam=0.1)]
    return Pipeline(stages=stages).fit(train)


def trip_duration_model(yellow: DataFrame, held_out: Sequence[int] = HELD_OUT_MONTHS) -> DataFrame:
    """Train on the other months, score the held-out months.

    One row per held-out month: trips scored, RMSE and MAE of the model in
    seconds, and the RMSE of always predicting the training mean duration.
    """
    examples = duration_examples(yellow).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = split_months(examples, held_out)
        mean = train.agg(F.avg("label").alias("m")).first()["m"]
        model = fit_duration_model(with_zone_means(train, train, leave_one_out=True))
        scored = model.transform(with_zone_means(test, train))
        err = F.col("prediction") - F.col("label")
        base = F.lit(mean).cast("double") - F.col("label")
        metrics = scored.groupBy("month").agg(
            F.count(F.lit(1)).alias("trips"),
            F.sqrt(F.avg(err * err)).alias("rmse_seconds"),
            F.avg(F.abs(err)).alias("mae_seconds"),
            F.sqrt(F.avg(base * base)).alias("baseline_rmse_seconds"),
        )
        return settled(metrics)
    finally:
        examples.unpersist()


TIP_NUMERIC = ("trip_distance", "fare_amount")


def tip_examples(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Every card-paid green and yellow trip that has a tip amount, as a model row; the label is 1 when a tip was given.

    Zones are numbered from 1; a missing zone id is 0.  A missing pickup time
    has an hour and weekday of its own, and a missing distance or fare is 0
    with a field that says so.
    """
    parts = []
    for df, pickup, text in ((green, "lpep_pickup_datetime", True), (yellow, "tpep_pickup_datetime", False)):
        ts = parse_timestamp(pickup, strict=False) if text else F.col(pickup)
        parts.append(
            df.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull()).select(
                F.coalesce(F.col("PULocationID") + 1, F.lit(0)).cast("double").alias("pu"),
                F.coalesce(F.col("DOLocationID") + 1, F.lit(0)).cast("double").alias("do"),
                ts.alias("pickup"),
                F.col("trip_distance").cast("double").alias("trip_distance"),
                F.col("fare_amount").cast("double").alias("fare_amount"),
                F.when(F.col("tip_amount") > 0, 1.0).otherwise(0.0).alias("label"),
                file_month("source_file").alias("month"),
            )
        )
    rows = with_calendar(parts[0].unionByName(parts[1]), "pickup").fillna({"hour": 24.0, "weekday": 7.0})
    missing = {f"no_{c}": (F.col(c).isNull() | F.isnan(c)).cast("double") for c in TIP_NUMERIC}
    # fillna also replaces NaN.
    return rows.withColumns(missing).fillna(0.0, subset=list(TIP_NUMERIC))


def fit_tip_model(train: DataFrame, store: str | None = None) -> PipelineModel:
    """Logistic regression of "tip given" on one-hot zones and calendar, distance and fare.

    With ``store`` the fitted model is saved there and the saved copy is
    returned: the copy carries no training summary (which holds the training
    DataFrame and its session), so scoring tasks ship only the coefficients.
    """
    numeric = [*TIP_NUMERIC, *(f"no_{c}" for c in TIP_NUMERIC)]
    stages = feature_stages(numeric) + [LogisticRegression(regParam=0.01, maxIter=50)]
    model = Pipeline(stages=stages).fit(train)
    if store is None:
        return model
    model.write().overwrite().save(store)
    return PipelineModel.load(store)


def tip_given_model(green: DataFrame, yellow: DataFrame,
                    held_out: Sequence[int] = HELD_OUT_MONTHS) -> DataFrame:
    """Train on the other months, score the held-out months.

    One row per held-out month: trips scored, the model's accuracy, the
    accuracy of always predicting the training majority, the share of trips
    tipped and the model's mean predicted tip probability.
    """
    examples = tip_examples(green, yellow).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = split_months(examples, held_out)
        model = fit_tip_model(train, run_folder(train.sparkSession, "tip-model"))
        rate = train.agg(F.avg("label").alias("r")).first()["r"] or 0.0
        majority = 1.0 if rate >= 0.5 else 0.0
        scored = model.transform(test).withColumn("p_tip", vector_to_array("probability")[1])
        metrics = scored.groupBy("month").agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((F.lit(majority) == F.col("label")).cast("double")).alias("majority_accuracy"),
            F.avg("label").alias("tipped_share"),
            F.avg("p_tip").alias("mean_tip_probability"),
        )
        return settled(metrics)
    finally:
        examples.unpersist()
