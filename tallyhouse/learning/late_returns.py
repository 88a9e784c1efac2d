"""Predict whether a rental will be returned late.

A logistic regression uses two features: the film's allowed rental duration and the customer's mean rental duration
(`habit`), smoothed toward the global mean for customers with little history. Both features have low cardinality, so
rentals are first aggregated into counts per combination. Fitting cost is then independent of the amount of history,
and because the counts are integers, the same input produces the same model regardless of partitioning.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    log,
    make_dt_interval,
    rint,
    struct,
    try_divide,
)

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.times import timestamp_literal, seconds_between
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.scratch import pin
from tallyhouse.sources.files import write_output
from tallyhouse.sources.literals import from_rows

# A customer's own history outweighs the global mean once it has more rentals than this.
_PRIOR_RENTALS = 3

# Expected durations, in log days, are quantized to steps of 2%.
_DURATION_QUANTIZATION_STEPS = 50

_MINUTES_PER_DAY = 24 * 60

_CUSTOMER_HISTORY_SCHEMA = "customer_id bigint, minutes bigint, returns bigint"
_WEIGHTED_EXAMPLE_SCHEMA = (
    "rental_duration smallint, habit double, was_late boolean, weight double"
)


def label_late_returns(
    rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Return rentals of known films with the film's `rental_duration` and a `was_late` label (null if still open)."""
    copies = skew_aware_join(
        inventory.select("inventory_id", "film_id"),
        film.select("film_id", "rental_duration"),
        "film_id",
    )
    was_late = col("return_date") - col("rental_date") > make_dt_interval(
        col("rental_duration")
    )
    return skew_aware_join(rental, copies, "inventory_id").select(
        "rental_id",
        "customer_id",
        "rental_date",
        "return_date",
        "rental_duration",
        was_late.alias("was_late"),
    )


def train(rentals: DataFrame, cutoff: datetime, model_dir: str) -> None:
    """Train on the `label_late_returns` rows that both started and ended before the cutoff, and save the model."""
    duration_seconds = greatest(
        seconds_between(col("rental_date"), col("return_date")), lit(0)
    ).cast("bigint")
    history = rentals.filter(
        (col("rental_date") < timestamp_literal(cutoff))
        & (col("return_date") < timestamp_literal(cutoff))
    )
    history = history.select(
        "customer_id",
        "rental_duration",
        "was_late",
        floor(duration_seconds / 60).alias("own_minutes"),
    )
    customer_stats = history.groupBy("customer_id").agg(
        F.sum("own_minutes").alias("minutes"), count("*").alias("returns")
    )
    customer_stats = write_output(customer_stats, f"{model_dir}/habits")

    # Use a leave-one-out mean to avoid target leakage: a rental's own duration is unknown at scoring time.
    expected_log_days = _expected_log_duration(
        col("minutes") - col("own_minutes"), col("returns") - 1, customer_stats
    )
    counts = (
        skew_aware_join(history, customer_stats, "customer_id")
        .groupBy("rental_duration", expected_log_days.alias("habit"), "was_late")
        .agg(count("*").cast("double").alias("weight"))
    )
    # A pseudocount of 0.5 per class keeps the fit defined when the history is empty or has only one class.
    pseudocounts = from_rows(
        rentals.sparkSession,
        [(1, 0.0, late, 0.5) for late in (False, True)],
        _WEIGHTED_EXAMPLE_SCHEMA,
    )
    # Each duration has at most a few hundred `habit` values. One sorted file makes the summation order deterministic.
    counts = pin(
        counts.union(pseudocounts).repartition(1).sortWithinPartitions(*counts.columns)
    )
    examples = counts.select(
        _build_feature_vector(col("habit")),
        col("was_late").cast("double").alias("label"),
        "weight",
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-4, tol=1e-4, maxIter=30
    ).fit(examples)
    model.save(f"{model_dir}/regression")


def score(rentals: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's `late_probability` to rentals with a `customer_id` and a `rental_duration`."""
    customer_stats = rentals.sparkSession.read.schema(_CUSTOMER_HISTORY_SCHEMA).parquet(
        f"{model_dir}/habits"
    )
    expected_log_days = _expected_log_duration(
        null_to_zero("minutes"), null_to_zero("returns"), customer_stats
    )
    features = skew_aware_join(rentals, customer_stats, "customer_id", "left").select(
        *rentals.columns, _build_feature_vector(expected_log_days)
    )
    scored = LogisticRegressionModel.load(f"{model_dir}/regression").transform(features)
    return scored.select(
        *rentals.columns,
        F.round(vector_to_array("probability")[1], 6).alias("late_probability"),
    )


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve (`auc`) over returned rentals for the 'model' and the 'baseline'.

    The baseline ranks by shortest allowed duration. Ties count as half. Only distinct scores are sorted, and the
    rounding in `score` bounds their cardinality.
    """
    risks = {
        "model": col("late_probability"),
        "baseline": -col("rental_duration").cast("double"),
    }
    rankings = [
        struct(lit(name).alias("ranking"), risk.alias("risk"))
        for name, risk in risks.items()
    ]
    counts_by_score = (
        scored.select("was_late", inline(array(*rankings)))
        .groupBy("ranking", "risk")
        .agg(
            count_if("was_late").alias("late"),
            count_if(~col("was_late")).alias("on_time"),
        )
    )
    negatives_below = (
        F.sum("on_time").over(Window.partitionBy("ranking").orderBy("risk"))
        - col("on_time") / 2
    )
    return (
        counts_by_score.withColumn("wins", col("late") * negatives_below)
        .groupBy("ranking")
        .agg(
            try_divide(
                F.sum("wins"), F.sum("late").cast("double") * F.sum("on_time")
            ).alias("auc")
        )
    )


def _expected_log_duration(
    total_minutes: Column, return_count: Column, customer_stats: DataFrame
) -> Column:
    global_mean = (
        customer_stats.agg(try_divide(F.sum("minutes"), F.sum("returns"))).first()[0]
        or 0.0
    )
    smoothed_mean = (total_minutes + _PRIOR_RENTALS * global_mean) / (
        return_count + _PRIOR_RENTALS
    )
    return (
        rint(
            log(greatest(smoothed_mean, lit(1)) / _MINUTES_PER_DAY)
            * _DURATION_QUANTIZATION_STEPS
        )
        / _DURATION_QUANTIZATION_STEPS
    )


def _build_feature_vector(expected_log_days: Column) -> Column:
    allowed_log_days = log(greatest(col("rental_duration"), lit(0.5)))
    return array_to_vector(array(allowed_log_days, expected_log_days)).alias("features")
