"""Tests for the standard analyses against hand-computed results for a ten-flight dataset."""

from datetime import date

import pytest

from flightlens.analytics import delays, itineraries, punctuality, traffic
from flightlens.sources.flight_files import read_flight_files
from tests.support import collect_sorted_tuples

MARCH_8, MARCH_10, MARCH_12 = (date(2008, 3, day) for day in (8, 10, 12))


@pytest.fixture(scope="module")
def flights(spark, ten_flights_dir):
    return read_flight_files(spark, ten_flights_dir)


def test_top_airports(flights):
    top_four = [("ORD", 9, 1), ("LAX", 4, 2), ("JFK", 3, 3), ("ATL", 2, 4)]
    assert collect_sorted_tuples(traffic.top_airports(flights)) == sorted(
        [*top_four, ("SEA", 1, 5), ("SFO", 1, 6)]
    )
    collapsed_ties_df = traffic.top_airports(flights, ties="collapse")
    assert collect_sorted_tuples(collapsed_ties_df) == sorted(
        [*top_four, ("SFO", 1, 5)]
    )


def test_pareto_summary(flights):
    assert collect_sorted_tuples(traffic.airport_pareto(flights)) == [
        (6, 20, 9, 11, 0.45, 0.55)
    ]
    assert collect_sorted_tuples(
        traffic.airport_pareto(flights, head_fraction=0.5)
    ) == [(6, 20, 16, 4, 0.8, 0.2)]


def test_pareto_report_supports_swapped_labels(flights):
    summary_df = traffic.airport_pareto(flights, ties="collapse")
    report_rows = collect_sorted_tuples(
        traffic.format_pareto_report(summary_df, swapped_labels=True)
    )
    assert [value for _, _, value in report_rows] == [5, 19, 10, 9, 10 / 19, 9 / 19]


def test_on_time_requires_exactly_zero_delay(flights):
    assert collect_sorted_tuples(punctuality.top_ontime_carriers(flights)) == [
        ("AA", 3, 1),
        ("DL", 1, 2),
    ]
    assert collect_sorted_tuples(punctuality.top_ontime_carriers(flights, n=1)) == [
        ("AA", 3, 1)
    ]


def test_carriers_by_origin(flights):
    untied_rows = [("ATL", "DL", 1, 1), ("ORD", "AA", 3, 1), ("ORD", "UA", 1, 2)]
    tie_broken_df = punctuality.top_carriers_by_origin(flights)
    collapsed_ties_df = punctuality.top_carriers_by_origin(flights, ties="collapse")
    assert collect_sorted_tuples(tie_broken_df) == sorted(
        [*untied_rows, ("JFK", "AA", 1, 1), ("JFK", "UA", 1, 2)]
    )
    assert collect_sorted_tuples(collapsed_ties_df) == sorted(
        [*untied_rows, ("JFK", "UA", 1, 1)]
    )


def test_destinations_by_origin(flights):
    top_destinations_df = punctuality.top_destinations_by_origin(flights, n=1)
    assert collect_sorted_tuples(top_destinations_df) == [
        ("ATL", "SFO", 1, 1),
        ("JFK", "ORD", 2, 1),
        ("ORD", "LAX", 3, 1),
    ]


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        ("worst", [("JFK", "UA", 30), ("ORD", "UA", 15)]),
        ("best", [("JFK", "AA", 0), ("ORD", "AA", 0)]),
    ],
)
def test_route_carriers(flights, order, expected):
    ranking_df = delays.route_carriers_by_delay(flights, n=1, order=order)
    multi_carrier_routes_df = ranking_df.filter(
        "dest IN ('ORD', 'LAX') AND origin <> 'SEA'"
    )
    assert (
        collect_sorted_tuples(
            multi_carrier_routes_df.select("origin", "carrier", "mean_arr_delay")
        )
        == expected
    )


def test_best_itineraries(flights):
    expected_trips = [
        ("JFK", "ORD", "JFK", MARCH_8, "0800", MARCH_10, "1500", 10, 1),
        ("JFK", "ORD", "LAX", MARCH_8, "0800", MARCH_10, "1200", -5, 1),
        ("ORD", "ATL", "SFO", MARCH_10, "0900", MARCH_12, "2400", 0, 1),
    ]
    assert (
        collect_sorted_tuples(itineraries.best_two_leg_itineraries(flights))
        == expected_trips
    )
    one_way_df = itineraries.best_two_leg_itineraries(flights, allow_round_trip=False)
    assert collect_sorted_tuples(one_way_df) == expected_trips[1:]


def test_collapsed_itineraries_keep_latest_leg_pair_per_delay(flights):
    trips_df = itineraries.best_two_leg_itineraries(flights, n=5, ties="collapse")
    lax_trips_df = trips_df.filter("dest = 'LAX'")
    assert collect_sorted_tuples(
        lax_trips_df.select("rank", "leg1_time", "leg2_time", "delay")
    ) == [
        (1, "1159", "1200", -5),
        (2, "1159", "1800", 25),
    ]


def test_layover_and_cutoff_are_configurable(flights):
    trips_df = itineraries.connect_legs(flights, layover_days=1, cutoff_hour=9)
    assert collect_sorted_tuples(trips_df) == [
        ("JFK", "ORD", "LAX", MARCH_8, "0800", date(2008, 3, 9), "1300", 0, 1)
    ]


def test_connect_legs_counts_all_leg_pairs(flights):
    trips_df = itineraries.connect_legs(flights)
    assert sum(row.pairs for row in trips_df.collect()) == 7
    assert (
        sum(row.pairs for row in itineraries.exclude_round_trips(trips_df).collect())
        == 5
    )


@pytest.mark.parametrize(
    "option", [{"n": 0}, {"ties": "keep"}, {"on_malformed": "ignore"}]
)
def test_invalid_options_are_rejected(flights, option):
    with pytest.raises(ValueError):
        traffic.top_airports(flights, **option)
