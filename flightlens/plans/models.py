"""Queries that fit models to flight data. Predictions use a time-based holdout set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlens.functions.predicates import left_on_time, all_not_null
from flightlens.models import (
    anomalies,
    clustering,
    effects,
    forecast,
    prediction,
    recommendation,
    regression,
)
from flightlens.plans.traffic import AIRPORT_TRAFFIC_CURVE_SQL
from flightlens.sources.tables import read_flights
from flightlens.storage.workspace import new_scratch_path

FIRST_SCORED_DATE = date(2024, 4, 1)
FIRST_FORECAST_DATE = date(2024, 6, 3)

AIRPORT_TRAFFIC_POWER_LAW_SQL = f"""
SELECT count(*) AS airports, if(airports > 1, regr_slope(y, x), NULL) AS slope,
       if(airports > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (SELECT ln(movements) AS y, ln(rank) AS x FROM ({AIRPORT_TRAFFIC_CURVE_SQL}))
"""


def airport_traffic_power_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to airport traffic by rank."""
    return regression.fit_traffic_power_law(read_flights(spark, data_dir))


CARRIER_DELAY_REGRESSION_SQL = """
SELECT carrier, count(*) AS flights,
       if(count(DISTINCT dep_delay) > 1, regr_slope(leg_delay, dep_delay), NULL) AS slope,
       if(slope IS NOT NULL, regr_intercept(leg_delay, dep_delay), NULL) AS intercept,
       if(slope IS NOT NULL AND count(DISTINCT leg_delay) > 1,
          corr(leg_delay, dep_delay) ** 2, NULL) AS r_squared
FROM flights WHERE carrier IS NOT NULL AND dep_delay IS NOT NULL AND leg_delay IS NOT NULL
GROUP BY carrier
"""


def carrier_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of signed arrival delay on departure delay per carrier."""
    return regression.carrier_delay_regression(read_flights(spark, data_dir))


def carrier_airport_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate carrier, origin and destination effects on arrival delay."""
    return effects.estimate_delay_effects(read_flights(spark, data_dir))


def _load_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    flights = read_flights(spark, data_dir)
    is_train = col("flight_date") < FIRST_SCORED_DATE
    return flights.filter(is_train), flights.filter(~is_train)


def predict_ontime_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict on-time departure probability on the test set."""
    train_df, test_df = _load_train_test_split(spark, data_dir)
    model_path = new_scratch_path(spark, "ontime-model")
    prediction.train_ontime_model(train_df, model_path)
    labeled_df = test_df.filter(all_not_null("dep_delay")).select(
        *prediction.ONTIME_INPUT_COLUMNS, left_on_time().alias("ontime")
    )
    scored_df = prediction.score_ontime(labeled_df.distinct(), model_path)
    return scored_df.select("flight_id", "ontime", "probability")


def predict_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict arrival delay as of departure on the test set."""
    train_df, test_df = _load_train_test_split(spark, data_dir)
    model_path = new_scratch_path(spark, "arrival-model")
    prediction.train_arrival_model(train_df, model_path)
    labeled_df = test_df.filter(all_not_null("dep_delay", "leg_delay")).select(
        *prediction.ARRIVAL_INPUT_COLUMNS, "leg_delay"
    )
    scored_df = prediction.score_arrival_delay(labeled_df.distinct(), model_path)
    return scored_df.select("flight_id", "leg_delay", "predicted_delay")


def forecast_airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily departures per airport, alongside the actuals."""
    return forecast.forecast_departures(
        read_flights(spark, data_dir), FIRST_FORECAST_DATE
    )


def cluster_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by punctuality and share of morning departures."""
    return clustering.cluster_airports(read_flights(spark, data_dir))


def recommend_carrier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten routes per carrier that it does not already serve."""
    return recommendation.recommend_routes(read_flights(spark, data_dir))


def unusual_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with anomalous traffic, delays or cancellations at each airport."""
    return anomalies.detect_airport_anomalies(read_flights(spark, data_dir))
