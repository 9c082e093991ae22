"""Validate models against closed-form solutions, held-out data and injected patterns."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from flightlens.models import (
    anomalies,
    clustering,
    effects,
    forecast,
    prediction,
    recommendation,
    regression,
)
from flightlens.plans import models as plans
from flightlens.sources.tables import read_flights
from tests.support import connect, data_dir, make_flights, collect_sorted_tuples


def test_regression_handles_degenerate_inputs(spark):
    points = {
        "flat": [(0, 3), (10, 3)],
        "single": [(5, 1), (5, 9)],
        "exact": [(0, 1), (4, 9)],
    }
    rows = [
        {"carrier": carrier, "dep_delay": x, "leg_delay": y}
        for carrier, pairs in points.items()
        for x, y in pairs
    ]
    assert collect_sorted_tuples(
        regression.carrier_delay_regression(make_flights(spark, rows))
    ) == [
        ("exact", 2, 2, 1, 1),
        ("flat", 2, 0, 3, None),
        ("single", 2, None, None, None),
    ]


def test_power_law_fit_requires_two_airports_with_different_traffic(spark):
    single_airport_df = make_flights(spark, [{"dest": None}])
    equal_traffic_df = make_flights(spark, [{}])
    assert collect_sorted_tuples(
        regression.fit_traffic_power_law(single_airport_df)
    ) == [(1, None, None, None)]
    assert collect_sorted_tuples(
        regression.fit_traffic_power_law(equal_traffic_df)
    ) == [(2, 0, 0, None)]


def assert_exact_effects(flights, penalty):
    complete_rows = (
        flights.select("carrier", "origin", "dest", "arr_delay").dropna().toPandas()
    )
    design = pd.get_dummies(
        complete_rows.drop(columns="arr_delay"), prefix_sep="=", dtype=float
    )
    mean = complete_rows.arr_delay.mean()
    x = design.to_numpy()
    normal_matrix = x.T @ x + penalty * np.eye(x.shape[1])
    solution = np.linalg.solve(normal_matrix, x.T @ (complete_rows.arr_delay - mean))
    assert collect_sorted_tuples(
        effects.estimate_delay_effects(flights, penalty)
    ) == sorted(
        (*name.split("="), design[name].sum(), pytest.approx(mean + effect, abs=1e-7))
        for name, effect in zip(design.columns, solution)
    )


@pytest.mark.parametrize("penalty", [100, 0.001])
def test_effects_match_ridge_regression_solution(spark, odd_dir, penalty):
    assert_exact_effects(read_flights(spark, odd_dir), penalty)


def test_effects_with_distributed_solver(spark, odd_dir, as_if_huge):
    assert_exact_effects(read_flights(spark, odd_dir), 100)


def held_out(tables_dir, non_null_expr):
    sql = f"SELECT DISTINCT * FROM flights WHERE flight_date IS NOT NULL AND {non_null_expr} IS NOT NULL"
    flights = connect(tables_dir).sql(sql).df().sort_values("flight_id")
    is_train = flights.flight_date < str(plans.FIRST_SCORED_DATE)
    return flights[is_train], flights[~is_train]


def test_ontime_model_outperforms_base_rate(spark):
    tables_dir = data_dir("sf0.01")
    train_df, test_df = held_out(tables_dir, "dep_delay")
    scored = (
        plans.predict_ontime_departure(spark, tables_dir)
        .orderBy("flight_id")
        .toPandas()
    )

    def log_loss(probability):
        return -np.mean(np.log(np.where(scored.ontime, probability, 1 - probability)))

    assert list(scored.flight_id) == list(test_df.flight_id)
    assert list(scored.ontime) == list(test_df.dep_delay == 0)
    assert log_loss(scored.probability) <= 0.96 * log_loss(
        np.mean(train_df.dep_delay == 0)
    )


def test_arrival_model_outperforms_constant_offset_baseline(spark):
    tables_dir = data_dir("sf0.01")
    train_df, test_df = held_out(tables_dir, "dep_delay + leg_delay")
    scored = (
        plans.predict_arrival_delay(spark, tables_dir).orderBy("flight_id").toPandas()
    )
    baseline = test_df.dep_delay + np.mean(train_df.leg_delay - train_df.dep_delay)
    assert list(scored.flight_id) == list(test_df.flight_id)
    error = np.linalg.norm(scored.predicted_delay - scored.leg_delay)
    assert error <= 0.96 * np.linalg.norm(baseline - test_df.leg_delay)


@pytest.mark.parametrize(
    "train", [prediction.train_ontime_model, prediction.train_arrival_model]
)
def test_training_converges_before_max_iterations(spark, tmp_path, train):
    losses = train(read_flights(spark, data_dir("sf0.01")), f"{tmp_path}/model")
    model = PipelineModel.load(f"{tmp_path}/model").stages[-1]
    assert 2 < len(losses) < model.getMaxIter()
    assert losses[-2] - losses[-1] <= model.getTol() * losses[0]


@pytest.mark.parametrize("delays", [[], [0, 0], [0, 10, 20]])
def test_scores_flights_with_null_or_unseen_features(spark, tmp_path, delays):
    train_df = make_flights(spark, [{"dep_delay": delay} for delay in delays])
    null_features = {"carrier": None, "origin": None, "dest": None, "dep_time": None}
    test_df = make_flights(
        spark, [{}, null_features, {"carrier": "NEW", "dep_time": "TBD"}]
    )
    prediction.train_ontime_model(train_df, f"{tmp_path}/ontime")
    prediction.train_arrival_model(train_df, f"{tmp_path}/arrival")

    ontime_inputs = test_df.select(*prediction.ONTIME_INPUT_COLUMNS)
    ontime_predictions = prediction.score_ontime(
        ontime_inputs, f"{tmp_path}/ontime"
    ).collect()
    arrival_inputs = test_df.select(*prediction.ARRIVAL_INPUT_COLUMNS)
    arrival_predictions = prediction.score_arrival_delay(
        arrival_inputs, f"{tmp_path}/arrival"
    ).collect()
    assert [0 < row.probability < 1 for row in ontime_predictions] == [True] * 3
    assert [np.isfinite(row.predicted_delay) for row in arrival_predictions] == [
        True
    ] * 3


@pytest.mark.parametrize(
    ("scale", "flown"),
    [
        ("sf0.001", "true"),
        ("sf0.1", "true"),
        pytest.param(
            "sf0.1", "flight_date >= '2024-03-01' OR flight_id % 4 = 0", id="growing"
        ),
    ],
)
def test_forecast_outperforms_seasonal_naive_baseline(spark, scale, flown):
    tables_dir = data_dir(scale)
    start = plans.FIRST_FORECAST_DATE
    sql = (
        f"SELECT origin, flight_date, count(*) FROM flights WHERE {flown} GROUP BY ALL"
    )
    counts = {
        (o, day): n
        for o, day, n in connect(tables_dir).sql(sql).fetchall()
        if o and day
    }
    rows = forecast.forecast_departures(
        read_flights(spark, tables_dir).where(flown), start
    ).collect()
    assert len(rows) == 28 * len({origin for origin, day in counts if day < start})

    error = naive_error = 0
    for origin, day, departures, predicted in rows:
        assert departures == counts.get((origin, day), 0) and predicted >= 0
        baseline_day = start - timedelta(7 - (day - start).days % 7)
        error += (predicted - departures) ** 2
        naive_error += (counts.get((origin, baseline_day), 0) - departures) ** 2
    assert error <= 0.7 * naive_error


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    start = date(2024, 6, 3)
    mondays = [
        {"flight_date": start - timedelta(weeks=weeks)} for weeks in range(1, 9)
    ] * 3
    future = [{"flight_date": start + timedelta(1)}] * 50 + [
        {"flight_date": start, "origin": "X"}
    ]
    flights = make_flights(spark, mondays + future)
    forecasts = collect_sorted_tuples(
        forecast.forecast_departures(flights, start, days=2)
    )
    assert forecasts == [
        ("JFK", start, 0, pytest.approx(3)),
        ("JFK", start + timedelta(1), 50, 0),
    ]


def test_forecast_adapts_to_changed_weekly_seasonality(spark):
    start = date(2024, 6, 3)
    tuesdays_then_mondays = [
        start - timedelta(7 * weeks_ago - (weeks_ago > 12))
        for weeks_ago in range(1, 50)
    ]
    flights = make_flights(
        spark, [{"flight_date": day} for day in tuesdays_then_mondays] * 10
    )
    monday, tuesday = collect_sorted_tuples(
        forecast.forecast_departures(flights, start, days=2)
    )
    assert monday[-1] > 9 and tuesday[-1] < 1


@pytest.fixture(scope="module")
def flooded(spark):
    """Return 200 flights per day for 140 days, plus a spike of 14,000 extra on 10 January."""
    day_offset = when(col("id") < 28_000, col("id") % 140).otherwise(9).cast("int")
    flights = spark.range(42_000).withColumn(
        "flight_date", date_add(lit("2024-01-01"), day_offset)
    )
    delays = dict.fromkeys(("dep_delay", "leg_delay", "arr_delay"), lit(0.0))
    return flights.withColumns({"origin": lit("JFK"), **delays})


def test_single_day_spike_does_not_cause_false_positives(flooded):
    flagged = anomalies.detect_airport_anomalies(flooded).select(
        "flight_date", "measure"
    )
    assert collect_sorted_tuples(flagged) == [(date(2024, 1, 10), "departures")]


def test_clusters_are_compact_and_converged(spark):
    airports = plans.cluster_airports(spark, data_dir("sf0.1")).toPandas()
    points = airports[["ontime_share", "morning_share"]]
    centroids = points.groupby(airports.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), airports.cluster]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert airports.departures.min() >= 20
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert (
        assigned_distances.sum()
        <= 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [0, 1, 2])
def test_fewer_distinct_points_than_clusters(spark, kinds):
    rows = [
        {"origin": f"{group}{suffix}", "dep_delay": group}
        for group in range(kinds)
        for suffix in "ab"
    ]
    clustered = clustering.cluster_airports(
        make_flights(spark, rows), min_departures=1
    ).collect()
    assert len({(row.origin[0], row.cluster) for row in clustered}) == kinds
    assert {row.cluster for row in clustered} == set(range(kinds))


def test_clustering_warns_on_low_explained_variance(spark):
    # Two clusters explain under half of the variance of these five points.
    rows = [
        {
            "origin": f"{x}{y}",
            "dep_delay": int(n < x),
            "dep_time": "1700" if n < y else "0800",
        }
        for x, y in [(5, 10), (10, 6), (8, 1), (2, 1), (0, 6)]
        for n in range(10)
    ]
    with pytest.warns(UserWarning, match="half of the variance"):
        assert clustering.cluster_airports(make_flights(spark, rows), 2, 1).count() == 5


def test_recommendations_find_held_out_routes(spark):
    flights = read_flights(spark, data_dir("sf0.1")).where(
        "origin <> dest AND carrier IS NOT NULL"
    )
    key_columns = ["carrier", least("origin", "dest"), greatest("origin", "dest")]
    is_held_out = pmod(xxhash64(*key_columns), lit(10)) == 0
    train_df = flights.where(~is_held_out)
    held_out_routes = set(
        collect_sorted_tuples(
            flights.where(is_held_out).select(*key_columns).distinct()
        )
    )
    train_routes = set(collect_sorted_tuples(train_df.select(*key_columns).distinct()))
    recommended = collect_sorted_tuples(
        recommendation.recommend_routes(train_df).select(*key_columns)
    )

    busiest_routes = (
        train_df.groupBy(*key_columns[1:]).count().orderBy(desc("count")).collect()
    )
    popularity_baseline = []
    for carrier in {carrier for carrier, _, _ in recommended}:
        popularity_baseline += [
            key
            for a, b, _ in busiest_routes
            if (key := (carrier, a, b)) not in train_routes
        ][:10]
    assert len(set(recommended)) == len(recommended)
    assert not train_routes & set(recommended)
    assert len(held_out_routes & set(recommended)) > len(
        held_out_routes & set(popularity_baseline)
    )


def test_flags_only_injected_anomalies(spark):
    rng, start = random.Random(5), date(2024, 1, 1)
    closure_day, storm_day, strike_day = (
        start + timedelta(days) for days in (30, 72, 100)
    )
    rows = []
    for airport, low_traffic_weekday in (("JFK", 5), ("LAX", 6)):
        for day in (start + timedelta(days) for days in range(150)):
            mean_departures = (10 if day.weekday() == low_traffic_weekday else 30) * (
                1 + day.month / 5
            )
            event_day = day if airport == "JFK" else None
            for _ in range(
                0 if event_day == closure_day else round(rng.gauss(mean_departures, 2))
            ):
                delay = 60 * (rng.random() < (0.9 if event_day == storm_day else 0.15))
                if rng.random() < (0.5 if event_day == strike_day else 0.02):
                    delay = None
                delays = dict.fromkeys(("dep_delay", "leg_delay", "arr_delay"), delay)
                rows.append({"origin": airport, "flight_date": day, **delays})
    flights = make_flights(
        spark, [*rows, {"origin": None}, {"flight_date": None}, {"origin": "X"}]
    )

    flagged = anomalies.detect_airport_anomalies(flights)
    assert collect_sorted_tuples(
        flagged.select("airport", "flight_date", "measure", col("score") > 0)
    ) == [
        ("JFK", closure_day, "departures", False),
        ("JFK", storm_day, "late_departures", True),
        ("JFK", strike_day, "cancellations", True),
    ]
