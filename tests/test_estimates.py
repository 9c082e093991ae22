"""Compare sketch and sample estimates with exact results on edge cases and the largest dataset."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, when

from flightlens.analytics import estimates
from flightlens.plans import estimates as plans
from flightlens.plans.shared_sql import FLIGHT_MONTH_SQL, FLIGHT_PAIRS_SQL
from flightlens.sources.tables import read_flights
from tests.support import connect, data_dir, make_flights, collect_sorted_tuples


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def index_by_key(rows, width=2):
    return {tuple(row[:width]): tuple(row[width:]) for row in rows}


def exact(tables_dir, sql, width=2):
    return index_by_key(connect(tables_dir).sql(sql).fetchall(), width)


def assert_counts_and_estimates_match(actual, expected):
    assert actual.keys() == expected.keys()
    assert all(actual[key][0] == expected[key][0] for key in expected)
    approx_counts, exact_counts = (
        np.array([table[key][1] for key in expected]) for table in (actual, expected)
    )
    assert (
        np.mean(abs(approx_counts - exact_counts) <= np.maximum(0.05 * exact_counts, 1))
        >= 0.99
    )
    assert np.all(
        abs(approx_counts - exact_counts) <= np.maximum(0.15 * exact_counts, 3)
    )


def test_distinct_aircraft(spark, folder):
    sql = """
        SELECT origin, period, count(*), count(DISTINCT tail_number)
        FROM (SELECT *, unnest([strftime(flight_date, '%Y-%m'), 'all']) AS period FROM flights)
        WHERE origin || tail_number || flight_date IS NOT NULL GROUP BY ALL"""
    actual = plans.approx_airport_aircraft(spark, folder).collect()
    assert_counts_and_estimates_match(index_by_key(actual), exact(folder, sql))


def test_merges_sketches_from_separate_runs(spark):
    def build_sketches(start, end):
        flights = spark.range(start, end).selectExpr(
            "'JFK' AS origin",
            "DATE '2024-03-08' AS flight_date",
            "string(id) AS tail_number",
        )
        return estimates.build_monthly_aircraft_sketches(flights)

    merged_df = estimates.estimate_distinct_aircraft(
        build_sketches(0, 200_000).union(build_sketches(100_000, 300_000))
    )
    assert collect_sorted_tuples(merged_df) == [
        ("JFK", period, 400_000, pytest.approx(300_000, rel=0.05))
        for period in ("2024-03", "all")
    ]


def test_trip_reach(spark, folder):
    sql = f"""
        SELECT origin, date_trunc('month', leg1_date)::DATE, count(DISTINCT hub),
               count(DISTINCT dest)
        FROM {FLIGHT_PAIRS_SQL} GROUP BY ALL"""
    actual = plans.approx_trip_reach(spark, folder).collect()
    assert_counts_and_estimates_match(index_by_key(actual), exact(folder, sql))


def test_quantiles(spark, folder):
    sql = f"""
        SELECT carrier, {FLIGHT_MONTH_SQL}, list(leg_delay) FROM flights
        WHERE carrier || flight_date || leg_delay IS NOT NULL GROUP BY ALL"""
    actual = index_by_key(plans.approx_delay_quantiles(spark, folder).collect())
    expected = exact(folder, sql)
    assert actual.keys() == expected.keys()
    for key, (flight_count, *quantiles) in actual.items():
        delays = np.array(expected[key][0])
        assert flight_count == len(delays)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert np.sum(delays < value) <= (probability + 0.002) * flight_count + 1
            assert np.sum(delays <= value) >= (probability - 0.002) * flight_count - 1


def assert_heavy_hitter_routes(flights):
    route_counts = (
        flights.dropna(subset=["origin", "dest"]).groupBy("origin", "dest").count()
    )
    expected = {
        key: count for key, (count,) in index_by_key(route_counts.collect()).items()
    }
    actual = index_by_key(estimates.find_frequent_routes(flights).collect())
    total = sum(expected.values())
    assert actual.keys() >= {
        route for route, count in expected.items() if count >= 0.001 * total
    }
    for route, (estimate, reported_total) in actual.items():
        assert reported_total == total
        assert expected[route] >= 0.0005 * total >= abs(estimate - expected[route])


def test_heavy_hitter_routes(spark, folder):
    assert_heavy_hitter_routes(read_flights(spark, folder))


def test_heavy_hitters_with_more_routes_than_counters(spark):
    origin = when(col("id") < 6000, floor(col("id") / 300)).otherwise(col("id"))
    flights = (
        spark.range(300_000)
        .select(origin.cast("string"), lit("X"))
        .toDF("origin", "dest")
    )
    assert_heavy_hitter_routes(flights)


def test_carrier_overlap(spark, folder):
    sql = f"""
        SELECT carrier, list(DISTINCT hash(origin, dest, {FLIGHT_MONTH_SQL})) FROM flights
        WHERE carrier || origin || dest || flight_date IS NOT NULL GROUP BY ALL"""
    markets = {
        carrier: set(hashes)
        for (carrier,), (hashes,) in exact(folder, sql, width=1).items()
    }
    actual = index_by_key(plans.approx_carrier_overlap(spark, folder).collect())
    assert actual.keys() == {(a, b) for a in markets for b in markets if a < b}
    for (a, b), (overlap,) in actual.items():
        exact_jaccard = len(markets[a] & markets[b]) / len(markets[a] | markets[b])
        assert abs(overlap - exact_jaccard) <= min(0.005 + 0.2 * exact_jaccard, 0.05)


def test_sampled_rates(spark, folder):
    sql = """
        SELECT carrier, count(*), avg((dep_delay = 0 AND arr_delay = 0)::INTEGER)
        FROM (SELECT DISTINCT * FROM flights) WHERE carrier || dep_delay || arr_delay IS NOT NULL
        GROUP BY ALL"""
    actual = index_by_key(plans.sampled_ontime_rates(spark, folder).collect(), width=1)
    expected = exact(folder, sql, width=1)
    assert actual.keys() == expected.keys()
    for carrier, (flight_count, sample_size, rate, margin) in actual.items():
        assert flight_count == expected[carrier][0]
        assert abs(sample_size - flight_count / 10) <= 1.5 * flight_count**0.5 + 3
        if sample_size:
            assert abs(rate - expected[carrier][1]) <= 2.5 / sample_size**0.5
            assert margin == pytest.approx(
                1.96 * (rate * (1 - rate) / sample_size) ** 0.5
            )
        else:
            assert rate is margin is None


def test_sampling_is_invariant_to_partitioning_and_duplicates(spark):
    flights = make_flights(spark, [{"dep_delay": i % 2} for i in range(500)])
    duplicated_df = flights.union(flights).repartition(3)
    assert collect_sorted_tuples(
        estimates.estimate_ontime_rates(duplicated_df)
    ) == collect_sorted_tuples(estimates.estimate_ontime_rates(flights))
