"""Property-based tests for invariants that must hold for any flight data."""

from datetime import date, timedelta
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flightlens.analytics import delays, itineraries, punctuality, traffic
from tests.support import fast_hypothesis_settings, make_flights, collect_sorted_tuples

airports = st.sampled_from("XY")
flights_strategy = st.lists(
    st.fixed_dictionaries(
        {
            "flight_date": st.sampled_from([date(2024, 2, 28), date(2024, 3, 1)]),
            "carrier": st.sampled_from("ABC"),
            "origin": airports,
            "dest": airports,
            "dep_time": st.sampled_from(["0600", "1159", "1200", "2400"]),
            "dep_delay": st.integers(-1, 1),
            "leg_delay": st.integers(-1, 1),
            "arr_delay": st.integers(0, 2),
        }
    ),
    min_size=60,
    max_size=120,
)


@fast_hypothesis_settings
@given(flights_strategy)
def test_pareto_head_and_tail_sum_to_total(spark, rows):
    summary = traffic.airport_pareto(
        make_flights(spark, rows), head_fraction=0.5
    ).first()
    assert summary.total == summary.head_total + summary.tail_total == 2 * len(rows)
    assert summary.head_share + summary.tail_share == pytest.approx(1)


@fast_hypothesis_settings
@given(flights_strategy, st.sampled_from(["break", "collapse"]))
def test_rankings_ignore_row_order_and_partitioning(spark, rows, ties):
    flights = make_flights(spark, rows)
    shuffled = make_flights(spark, rows[::-1]).repartition(3)
    for rank_fn in (punctuality.top_carriers_by_origin, delays.route_carriers_by_delay):
        assert collect_sorted_tuples(
            rank_fn(flights, n=2, ties=ties)
        ) == collect_sorted_tuples(rank_fn(shuffled, n=2, ties=ties))


@pytest.mark.parametrize("n", [1, 4, 1000])
@fast_hypothesis_settings
@given(flights_strategy)
def test_best_two_leg_itineraries_match_brute_force(spark, n, rows):
    pairs = sorted(
        (
            (a["origin"], a["dest"], b["dest"]),
            (b["leg_delay"], a["dep_time"], b["dep_time"]),
        )
        for a in rows
        for b in rows
        if (a["dest"], a["flight_date"] + timedelta(2))
        == (b["origin"], b["flight_date"])
        and a["dep_time"] < "1200" <= b["dep_time"]
    )
    expected = [
        (*trip, rank, *pair)
        for trip, group in groupby(pairs, key=lambda entry: entry[0])
        for rank, (_, pair) in enumerate(list(group)[:n], start=1)
    ]
    trips = itineraries.best_two_leg_itineraries(make_flights(spark, rows), n)
    columns = ["origin", "hub", "dest", "rank", "delay", "leg1_time", "leg2_time"]
    assert collect_sorted_tuples(trips.select(*columns)) == expected


def test_itineraries_keep_edge_cases_and_duplicates_and_drop_invalid_rows(spark):
    leg1 = {"origin": "", "dep_time": "0000"}
    leg2 = {
        "origin": "ORD",
        "dest": "LAX",
        "flight_date": date(2024, 3, 10),
        "dep_time": "2400",
    }
    rows = [leg1, leg1, {"origin": "", "dep_time": "0005"}, {**leg2, "leg_delay": -0.5}]
    rows += [{**leg2, "dep_time": "1200", "leg_delay": float("nan")}]
    rows += [{**leg2, name: None} for name in (*leg2, "leg_delay")]
    rows += [{**leg1, "dep_time": time} for time in ("", "1", " 001", "0060", "noon")]
    flights = make_flights(spark, rows)
    trips = itineraries.best_two_leg_itineraries(flights, n=4)
    assert collect_sorted_tuples(
        trips.selectExpr("rank", "leg1_time", "leg2_time", "string(delay)")
    ) == [
        (1, "0000", "2400", "-0.5"),
        (2, "0000", "2400", "-0.5"),
        (3, "0005", "2400", "-0.5"),
        (4, "0000", "1200", "NaN"),
    ]
    assert itineraries.best_two_leg_itineraries(flights.limit(0), n=4).isEmpty()
