"""Spark ML models for per-flight on-time departure probability and arrival delay.

Both are linear models on hashed features, so null and unseen codes need no special handling.
Flights with identical features are aggregated into one weighted row before training. This yields
the same model and bounds the size of the table that the optimizer scans on every iteration.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
    weekday,
    when,
)

from flightlens.functions import schedule
from flightlens.functions.predicates import left_on_time, all_not_null
from flightlens.storage.workspace import checkpoint

ONTIME_INPUT_COLUMNS = ("flight_id", "flight_date", "dep_time", "carrier", "origin")
ARRIVAL_INPUT_COLUMNS = ("flight_id", "carrier", "dest", "dep_delay")

_HASH_BUCKETS = 2**15
# Ridge penalty as a pseudo-count: a code with about this many flights has its effect shrunk by half.
_PRIOR_FLIGHTS = 20.0
_MIN_PROBABILITY = 1e-6
# Spark ML requires an iteration limit. Both losses are convex, so training stops on the tolerance.
_UNLIMITED = 2**31 - 1


def _ontime_features() -> dict[str, Column]:
    hour = when(schedule.is_clock_time(col("dep_time")), schedule.departure_hour())
    return {
        "carrier": col("carrier"),
        "origin": col("origin"),
        "weekday": weekday("flight_date").cast("string"),
        "hours_after_noon": (hour - 12).cast("double"),
    }


def _arrival_features() -> dict[str, Column]:
    return {
        "carrier": col("carrier"),
        "dest": col("dest"),
        "dep_delay": col("dep_delay"),
        "left_on_time": left_on_time(),
    }


def _build_training_data(
    flights: DataFrame, features: Mapping[str, Column], label: Column, is_class: bool
) -> tuple[DataFrame, int]:
    """Return the weighted training rows (features, label, weight) and their total weight.

    As in Laplace smoothing, a pseudo-observation with null features is added for each class, or one
    with label 0 for regression. This keeps the fit finite even on single-class or empty input.
    """
    group_keys = [expr.alias(name) for name, expr in features.items()]
    aggregated = flights.groupBy(*group_keys, *([label] if is_class else [])).agg(
        avg(label).alias("label"), count("*").alias("weight")
    )
    pseudo_rows = flights.sparkSession.range(
        2 if is_class else 1, numPartitions=1
    ).select(col("id").cast("double").alias("label"), lit(1).alias("weight"))
    observed = aggregated.select(*features, "label", "weight")
    train_df = checkpoint(observed.unionByName(pseudo_rows, allowMissingColumns=True))
    return train_df, train_df.agg(F.sum("weight")).first()[0]


def _fit_and_save(train_df: DataFrame, estimator: Estimator, path: str) -> list[float]:
    feature_cols = train_df.drop("label", "weight").columns
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    estimator.setParams(
        weightCol="weight", standardization=False, tol=1e-4, maxIter=_UNLIMITED
    )
    model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    model.save(path)
    return model.stages[-1].summary.objectiveHistory


def train_ontime_model(flights: DataFrame, path: str) -> list[float]:
    """Train an on-time departure classifier on schedule features only and save it to ``path``.

    The path must not already exist. Returns the loss after each iteration.
    """
    labeled = (
        flights.filter(all_not_null("dep_delay"))
        .select(*ONTIME_INPUT_COLUMNS, "dep_delay")
        .distinct()
    )
    label = left_on_time().cast("double")
    train_df, total_weight = _build_training_data(
        labeled, _ontime_features(), label, is_class=True
    )
    # Each flight contributes at most 1/4 to the second derivative of the log loss.
    reg_param = _PRIOR_FLIGHTS / 4 / total_weight
    return _fit_and_save(
        train_df, LogisticRegression(family="binomial", regParam=reg_param), path
    )


def score_ontime(flights: DataFrame, path: str) -> DataFrame:
    """Add the on-time departure ``probability``, using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(flights.withColumns(_ontime_features()))
    lower_clipped = greatest(vector_to_array("probability")[1], lit(_MIN_PROBABILITY))
    probability = least(lower_clipped, lit(1 - _MIN_PROBABILITY))
    return scored.select(*flights.columns, probability.alias("probability"))


def train_arrival_model(flights: DataFrame, path: str) -> list[float]:
    """Train a regression on the change in delay from departure to arrival and save it to ``path``.

    The path must not already exist. Returns the loss after each iteration.
    """
    labeled = flights.filter(all_not_null("dep_delay", "leg_delay")).select(
        *ARRIVAL_INPUT_COLUMNS, "leg_delay"
    )
    label = col("leg_delay") - col("dep_delay")
    train_df, total_weight = _build_training_data(
        labeled.distinct(), _arrival_features(), label, is_class=False
    )
    # Spark divides the linear regression penalty by the label's standard deviation.
    label_stddev = train_df.agg(stddev_pop("label")).first()[0]
    reg_param = _PRIOR_FLIGHTS * label_stddev / total_weight
    return _fit_and_save(
        train_df, LinearRegression(solver="l-bfgs", regParam=reg_param), path
    )


def score_arrival_delay(flights: DataFrame, path: str) -> DataFrame:
    """Add the ``predicted_delay`` for departed flights, using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(
        flights.withColumns(_arrival_features())
    )
    predicted_delay = col("dep_delay") + col("prediction")
    return scored.select(*flights.columns, predicted_delay.alias("predicted_delay"))
