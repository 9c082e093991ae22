"""Test the predefined queries on small synthetic inputs against hand-computed results.

Unless overridden, each row is an on-time AA flight from JFK to ORD on Friday 8 March 2024 at
08:00 that takes an hour, and its ``flight_id`` is its 1-based position.
"""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from flightlens.plans.catalog import discover_plans
from tests.odd_tables import write_table
from tests.support import make_flight_rows, collect_sorted_tuples

PLANS = discover_plans()
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
CANCELLED_FIELDS = dict.fromkeys(("dep_delay", "leg_delay", "arr_delay"))


def march_date(day):
    return date(2024, 3, day)


def onward(time="1500", delay=0, **overrides):
    """Build a second leg for the default flight: ORD to LAX, two days later."""
    route = {"origin": "ORD", "dest": "LAX", "flight_date": march_date(10)}
    return {**route, "dep_time": time, "leg_delay": delay, **overrides}


def make_trip_request(request_id, hub="ORD", dest="LAX"):
    return (
        request_id,
        datetime(2024, 3, 1, tzinfo=timezone.utc),
        "JFK",
        hub,
        dest,
        march_date(8),
    )


def line(
    carrier="AA", origin="JFK", city="", time="0800", dep_delay="0", arr_delay="0"
):
    return f"2024-03-08,,{carrier},,{origin},{city},ORD,,{time},,{dep_delay},,0,{arr_delay}"


@pytest.fixture
def answer(spark, tmp_path, request):
    """Return a function that runs the query matching the test's name on the given tables."""

    def run_query(flights=(), lines=(), **tables):
        tables["flights"] = make_flight_rows(flights)
        tables["flight_lines"] = [
            (index, "file", text) for index, text in enumerate(lines)
        ]
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        result = PLANS[request.node.name.removeprefix("test_")].run(
            spark, str(tmp_path)
        )
        timestamp_casts = {
            n: col(n).cast("string")
            for n, dtype in result.dtypes
            if dtype == "timestamp"
        }
        return collect_sorted_tuples(result.withColumns(timestamp_casts))

    return run_query


def test_carrier_scorecard(answer):
    flights = [
        {},
        {"arr_delay": -4},
        {"dep_delay": None, "arr_delay": 10},
        {"carrier": "UA"},
        {"carrier": "A0", **CANCELLED_FIELDS},
        {"carrier": None},
    ]
    assert answer(flights, carriers=[("AA", "Alpha"), ("ZZ", "Idle")]) == [
        ("A0", None, 1, 0, 0, None, None, 3, 3),
        ("AA", "Alpha", 3, 2, 1, 0.5, 2, 1, 2),
        ("UA", None, 1, 1, 1, 1, 0, 2, 1),
    ]


def test_airport_profiles(answer):
    flights = [{"carrier": code} for code in "LKJIHGFEDCBAL"]
    flights += [
        {"carrier": None, "dest": "JFK"},
        {"origin": "ORD", "dest": None, "dep_delay": 1},
    ]
    assert answer(flights, airports=[("JFK", "York", None), ("OLD", "Gone", "R1")]) == [
        ("JFK", "York", None, 15, list("LABCDEFGHI"), ["ORD", "JFK"]),
        ("OLD", "Gone", "R1", 0, [], []),
        ("ORD", None, None, 14, [], []),
    ]


def test_punctuality_cube(answer):
    flights = [
        {},
        {"flight_date": date(2024, 4, 30), "arr_delay": -6},
        {"carrier": None},
    ]
    assert answer(flights) == [
        (0, "AA", "JFK", MARCH, 1, 1, 0),
        (0, "AA", "JFK", APRIL, 1, 0, -6),
        (1, "AA", "JFK", None, 2, 1, -3),
        (2, "AA", None, MARCH, 1, 1, 0),
        (2, "AA", None, APRIL, 1, 0, -6),
        (3, "AA", None, None, 2, 1, -3),
        (4, None, "JFK", MARCH, 1, 1, 0),
        (4, None, "JFK", APRIL, 1, 0, -6),
        (5, None, "JFK", None, 2, 1, -3),
        (6, None, None, MARCH, 1, 1, 0),
        (6, None, None, APRIL, 1, 0, -6),
        (7, None, None, None, 2, 1, -3),
    ]


def test_punctuality_by_weekday_hour(answer):
    flights = [
        {},
        {"dep_time": "0859"},
        {"dep_time": "2400", "flight_date": march_date(10)},
        {"dep_time": "0700"},
        {"dep_time": "0900", "dep_delay": -2},
        {"dep_time": "2460"},
    ]
    assert answer(flights) == [
        ("JFK", 1, 0, 1, 1, 0, 2),
        ("JFK", 5, 7, 1, 1, 0, 3),
        ("JFK", 5, 8, 2, 2, 0, 1),
        ("JFK", 5, 9, 1, 0, -2, 4),
    ]


def test_rolling_airport_punctuality(answer):
    daily_delays = [(1, 0), (7, 5), (8, 5), (14, 0), (15, None), (28, 0)]
    assert answer(
        [
            {"flight_date": march_date(day), "dep_delay": delay}
            for day, delay in daily_delays
        ]
    ) == [
        ("JFK", march_date(1), 1, 1, 1, None),
        ("JFK", march_date(7), 1, 2, 0.5, None),
        ("JFK", march_date(8), 1, 2, 0, 1),
        ("JFK", march_date(14), 1, 2, 0.5, 0.5),
        ("JFK", march_date(28), 1, 1, 1, None),
    ]


def test_airport_disruption_spells(answer):
    delays_by_day = {
        1: [5],
        2: [None, 1, -3],
        3: [9, 0],
        4: [9],
        6: [9],
        7: [9],
        8: [9],
    }
    flights = [
        {"flight_date": march_date(d), "dep_delay": x}
        for d in delays_by_day
        for x in delays_by_day[d]
    ]
    assert answer(flights) == [
        ("JFK", march_date(1), march_date(2), 2, 4, 3),
        ("JFK", march_date(6), march_date(8), 3, 3, 3),
    ]


def test_route_adjusted_carrier_delay(answer):
    delays = [("AA", 10), ("AA", 20), ("UA", -3), ("DL", 9), (None, 100)]
    flights = [{"carrier": carrier, "arr_delay": delay} for carrier, delay in delays]
    assert answer([*flights, {"flight_date": date(2023, 3, 8), "arr_delay": 500}]) == [
        ("AA", 1, 2, 15, 3),
        ("DL", 1, 1, 9, 9),
        ("UA", 1, 1, -3, 13),
    ]


def test_carrier_head_to_head(answer):
    routes = {
        "ORD": [("AA", -2), ("AA", 4), ("UA", 1), (None, 0)],
        "LAX": [("AA", 0), ("UA", 1), ("aa", -1)],
        "SFO": [("AA", 0), ("UA", None)],
    }
    flights = [
        {"dest": d, "carrier": c, "arr_delay": x} for d in routes for c, x in routes[d]
    ]
    assert answer(flights) == [
        ("AA", "UA", 2, 1, 0, 1),
        ("AA", "aa", 1, 0, 1, 0),
        ("UA", "aa", 1, 0, 1, 0),
    ]


def test_route_delay_percentiles(answer):
    flights = [
        {"arr_delay": delay} for delay in (70, -5, 0, 0, 1, 2, 3, 4, 5, 60, None)
    ]
    assert answer([*flights, {"carrier": "UA", "arr_delay": 7}]) == [
        ("JFK", "ORD", "AA", 10, 2, 60, 70, 70),
        ("JFK", "ORD", "UA", 1, 7, 7, 7, 7),
    ]


def test_knock_on_delays(answer):
    legs = [
        (1, "0600", "A", "B", 0, 30),
        (3, "0900", "C", "D", 5, 9),
        (2, "0900", "B", "C", 40, 20),
        (2, "0900", "B", "C", 40, 20),
        (4, "1200", "X", "E", 9, 8),
        (5, "2400", "E", "F", 9, 9),
    ]
    columns = ("flight_id", "dep_time", "origin", "dest", "dep_delay", "arr_delay")
    flights = [dict(zip(columns, leg)) for leg in legs]
    next_day = {"flight_date": march_date(9), "origin": "F", "dep_delay": 9}
    assert answer([*flights, next_day]) == [(2, 1, 1, 30), (3, 1, 2, 5), (5, 4, 1, 8)]


def test_missed_connections(answer):
    def make_connection(time, day=9, **overrides):
        return onward(time, flight_date=march_date(day), **overrides)

    inbound_due_at_2315 = {"dep_time": "2215", "leg_delay": 20}
    flights = [
        inbound_due_at_2315,
        make_connection("2359", day=8),
        make_connection("2400", day=8, dep_delay=4),
        make_connection("0000", dep_delay=5),
        make_connection("0215"),
        make_connection("0215"),
        make_connection("0216"),
        make_connection("0100", carrier="UA"),
        make_connection("0100", dep_delay=None),
    ]
    assert answer(flights) == [("ORD", "AA", 4, 1, 0.25)]


def test_rebook_cancelled_flights(answer):
    flights = [
        CANCELLED_FIELDS,
        {},
        {"dep_time": "0900", "arr_delay": None},
        {"dep_time": "0000", "flight_date": march_date(9), "carrier": None},
        {"dep_time": "2400"},
        {**CANCELLED_FIELDS, "dep_time": "2400"},
        {**CANCELLED_FIELDS, "flight_id": 1},
    ]
    assert answer(flights) == [(1, 4, 960), (6, None, None)]


def test_monthly_top_airports(answer):
    flights = [{"origin": code, "dest": None} for code in "KJIHGFEDCBA"]
    flights += [{"origin": "K", "dest": "Z", "flight_date": APRIL}]
    flights += [{"origin": "K", "dest": "K", "flight_date": date(2024, 6, 30)}]
    assert answer(flights) == [
        *(
            (MARCH, code, 1, rank, 1 / 11, None, None)
            for rank, code in enumerate("ABCDEFGHIJ", 1)
        ),
        (APRIL, "K", 1, 1, 0.5, 11, 1),
        (APRIL, "Z", 1, 2, 0.5, None, None),
        (date(2024, 6, 1), "K", 2, 1, 1, None, None),
    ]


def test_carrier_network_pareto(answer):
    flights = [{"dest": code} for code in "ABCD"] + [
        {"carrier": "UA", "dest": c} for c in "ABC"
    ]
    flights += [{"carrier": None}, {"carrier": "DL", "origin": None, "dest": None}]
    assert answer(flights) == [
        ("AA", MARCH, 5, 8, 4, 4, 0.5),
        ("UA", MARCH, 4, 6, 0, 6, 0),
    ]


def test_busiest_airport_pairs(answer):
    return_flight = {"origin": "ORD", "dest": "JFK", "carrier": "UA"}
    other_flights = [
        {"dest": "LAX"},
        {"dest": "ATL"},
        {"dest": "JFK"},
        {"carrier": None},
    ]
    assert answer([return_flight, {}, *other_flights]) == [
        ("ATL", "JFK", 1, 2, 1, "AA", 1),
        ("JFK", "LAX", 1, 3, 1, "AA", 1),
        ("JFK", "ORD", 2, 1, 2, "AA", 0.5),
    ]


def test_airport_peak_load(answer):
    schedule = [("0800", 0), ("0900", None), ("2301", 89), ("2400", 30)]
    assert answer(
        [{"dep_time": time, "block_minutes": minutes} for time, minutes in schedule]
    ) == [
        ("JFK", 4, 2, "2024-03-08 23:01:00"),
        ("ORD", 2, 2, "2024-03-09 00:30:00"),
    ]


def test_hub_connection_counts(answer):
    first_legs = [{}, {"dep_time": "1159"}, {"origin": "SEA"}, {"dep_time": "1200"}]
    second_legs = [
        onward("1200"),
        onward("2400", dest="JFK"),
        onward("1159"),
        onward(delay=None),
    ]
    assert answer(first_legs + second_legs) == [("ORD", march_date(8), 3, 2, 6, 2, 4)]


def test_answer_trip_requests(answer):
    flights = [{}, {"dep_time": "0700", "leg_delay": 90}]
    flights += [onward("1200", 5), onward("2400", -1), onward("1800", -1)]
    requests = [
        make_trip_request(1),
        make_trip_request(1),
        make_trip_request(2, "ord"),
        make_trip_request(3, None),
    ]
    assert answer(flights, trip_requests=requests) == [
        (1, 6, "0700", "1800", -1),
        (2, 0, None, None, None),
        (3, 0, None, None, None),
    ]


def test_flexible_layover_trips(answer):
    lax_legs = [(8, "1500", -9), (9, "2400", 3), (10, "1200", 3), (13, "1500", -9)]
    flights = [
        {},
        *(
            onward(time, delay, flight_date=march_date(d))
            for d, time, delay in lax_legs
        ),
    ]
    flights += [
        onward(dest="SFO", delay=1),
        onward(dest="SFO", flight_date=march_date(12)),
    ]
    requests = [
        make_trip_request(n, dest=dest)
        for n, dest in enumerate(["LAX", "SFO", "SEA"], 1)
    ]
    assert answer(flights, trip_requests=requests * 2) == [
        (1, 1, "0800", "2400", 3),
        (2, 4, "0800", "1500", 0),
    ]


def test_lowest_total_delay_itineraries(answer):
    first_legs = [
        {"dep_time": "0600", "leg_delay": 9},
        {"leg_delay": -4},
        {"leg_delay": -4},
    ]
    second_legs = [onward("2400", 1), onward("1800", 1), onward("1200", 2)]
    assert answer(first_legs + second_legs) == [
        ("JFK", "ORD", "LAX", march_date(8), 2, 5, -3)
    ]


def test_single_carrier_trips(answer):
    first_legs = [
        {},
        {"carrier": "UA", "dep_time": "0600"},
        {"carrier": None, "origin": "SEA"},
    ]
    second_legs = [
        onward("1900", 7),
        onward("1300", 7, carrier="UA"),
        onward("1400", -2, carrier=None),
    ]
    assert answer(first_legs + second_legs) == [
        ("JFK", "ORD", "LAX", march_date(8), "AA", "0800", "1900", 7, 9)
    ]


def test_best_stopover_hubs(answer):
    delays = [
        ("A", 8, 5),
        ("B", 8, 5),
        ("C", 8, 0),
        ("C", 8, 50),
        ("C", 9, 10),
        ("D", 8, 4),
    ]
    flights = [{"dest": hub, "flight_date": march_date(day)} for hub, day, _ in delays]
    flights += [
        onward(delay=x, origin=hub, flight_date=march_date(day + 2))
        for hub, day, x in delays
    ]
    assert answer(flights) == [
        ("JFK", "LAX", "A", 1, 5, 3),
        ("JFK", "LAX", "C", 2, 5, 2),
        ("JFK", "LAX", "D", 1, 4, 1),
    ]


def test_malformed_line_audit(answer):
    lines = [
        line(city='"A, B"'),
        line(time="2401"),
        line(arr_delay="NaN"),
        line(" "),
        " \t",
        "x",
    ]
    assert answer(lines=lines) == [
        ("file", "carriers", 5, 3),
        ("file", "itineraries", 5, 2),
        ("file", "origin_carriers", 5, 2),
        ("file", "origin_destinations", 5, 1),
        ("file", "route_carriers", 5, 3),
        ("file", "traffic", 5, 1),
    ]


def test_unlisted_codes(answer):
    flights = [
        {"origin": " jfk"},
        {"flight_date": APRIL, "carrier": None},
        {"flight_date": None, "carrier": "jfk"},
    ]
    assert answer(flights, airports=[("JFK", None, None)], carriers=[("AA", None)]) == [
        ("carrier", "jfk", 1, None, None, None),
        ("dest", "ORD", 3, march_date(8), APRIL, None),
        ("origin", " jfk", 1, march_date(8), march_date(8), "JFK"),
    ]


def test_route_store_drift(answer):
    stored_delays = {"A": 1e-7, "B": 1e-6, "C": None, "K": 0.0}
    store_rows = [
        ("JFK", "ORD", carrier, delay) for carrier, delay in stored_delays.items()
    ]
    rows = answer(
        [{"carrier": code} for code in "KJIHGFEDCBA"], route_carrier_store=store_rows
    )
    assert [row[2:] for row in rows] == [
        ("A", 1e-7, 0, "same"),
        ("B", 1e-6, 0, "changed"),
        ("C", None, 0, "changed"),
        *((code, None, 0, "new") for code in "DEFGHIJ"),
        ("K", 0, None, "stale"),
    ]


def test_latest_flight_reports(answer):
    earlier_timestamp = datetime(2024, 3, 8, tzinfo=timezone.utc)
    revised_reports = [
        {"dep_delay": 1},
        {"dep_delay": 2, "arr_delay": None},
        {"reported_at": earlier_timestamp},
    ]
    null_carrier_reports = [
        {"flight_id": flight_id, "carrier": None} for flight_id in (7, 7, 8)
    ]
    assert answer(revised_reports + null_carrier_reports) == [
        (2, 2, None, 3),
        (7, 0, 0, 2),
        (8, 0, 0, 1),
    ]


def test_legacy_top_ontime_carriers(answer):
    tied = [line("AA"), line("UA")]
    malformed = [line(arr_delay=""), line(dep_delay="NA"), "x"]
    lines = [*tied, *[line("DL")] * 2, line("DL", arr_delay="-1"), *malformed]
    assert answer(lines=lines) == [("DL", 2, 2), ("UA", 1, 1), ("error", 3, 3)]


def test_legacy_origin_carriers(answer):
    lines = [line(f"C{count}") for count in range(1, 13) for _ in range(count)]
    lines += [
        line("AA", "SEA"),
        line("UA", "SEA"),
        line("ZZ", "SEA", dep_delay="1"),
        "x",
    ]
    assert answer(lines=lines) == [
        ("JFK", "C3", 3),
        ("SEA", "UA", 1),
        ("error", "error", 1),
    ]


def test_airport_count_differences(answer):
    assert answer(lines=[line(), line(origin='"JFK"'), line(city='"York, NY"')]) == [
        ('"JFK"', 1, 0),
        ("JFK", 2, 3),
        ('NY"', 1, 0),
        ("ORD", 2, 3),
    ]
