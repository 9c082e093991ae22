"""Compare graph analyses with plain Python reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from flightlens.network import (
    all_pairs,
    communities,
    journeys,
    pagerank,
    paths,
    structure,
)
from flightlens.sources.tables import read_flights, read_table
from tests.support import (
    data_dir,
    make_flights,
    read_flight_rows,
    collect_sorted_tuples,
)

VALID_TIMES = ["0000", "0045", "0130", "0900", "2315", "2400"]
INVALID_TIMES = ["930", None]
DATES = [date(2024, 3, 27) + timedelta(days) for days in range(10)]


@pytest.fixture(scope="module")
def flights(spark):
    """Build a test network with edge-case rows.

    It has a hub with spokes, a directed chain, a zero-delay cycle and a disconnected component.
    """
    rng = random.Random(3)
    main_airports = ["HUB"] * 5 + ["A", "B", "C", "D", "E", "F", "a", "Ż", "", None]
    chain = ["A", "k3", "k1", "k4", "k2"]
    routes = [
        (rng.choice(main_airports), rng.choice(main_airports)) for _ in range(45)
    ] * 6
    routes += [
        *zip(chain, chain[1:]),
        ("X", "Y"),
        ("Y", "X"),
        ("SELF", "SELF"),
        ("IN", "B"),
    ] * 6
    rows = [
        {
            "origin": origin,
            "dest": dest,
            "carrier": rng.choice(["AA", "AA", "UA", "DL", None]),
            "flight_date": rng.choice([None, *DATES]),
            "dep_time": rng.choice(VALID_TIMES * 2 + INVALID_TIMES),
            "block_minutes": rng.choice([45, 45, 45, 90, 1440, 0, None]),
            "leg_delay": rng.choice([-1, 0, 0, 1, None]),
            "arr_delay": rng.choice([-9, 0, 7, 30, None]),
        }
        for origin, dest in routes
    ]
    cycle = ["HUB", "r2", "r1", "r0", "r2", "HUB"]
    rows += [{"origin": origin, "dest": dest} for origin, dest in zip(cycle, cycle[1:])]
    return make_flights(spark, rows + rows[:20]).checkpoint()


def filter_valid_edges(rows, *required):
    non_null = [
        r
        for r in rows
        if all(r[name] is not None for name in ("origin", "dest", *required))
    ]
    return [row for row in non_null if row.origin != row.dest]


def find_busiest_origin(rows):
    return min(
        Counter(row.origin for row in rows).items(), key=lambda kv: (-kv[1], kv[0])
    )[0]


def breadth_first_search(adjacency, source):
    """Return the hop distance and number of shortest paths to each reachable airport."""
    visited, frontier = {source: (0, 1)}, [source]
    while frontier:
        counts = Counter()
        for airport in frontier:
            counts.update(
                {
                    dest: visited[airport][1]
                    for dest in adjacency[airport] - visited.keys()
                }
            )
        visited |= {
            airport: (visited[frontier[0]][0] + 1, n) for airport, n in counts.items()
        }
        frontier = list(counts)
    return visited


def all_pairs_bfs(rows):
    adjacency = defaultdict(set)
    for row in filter_valid_edges(rows):
        adjacency[row.origin].add(row.dest)
        adjacency.setdefault(row.dest, set())
    return {source: breadth_first_search(adjacency, source) for source in adjacency}


def build_monthly_adjacency(rows, *group_cols):
    networks = defaultdict(lambda: defaultdict(set))
    for row in filter_valid_edges(rows, "flight_date", *group_cols):
        network = networks[
            (*(row[name] for name in group_cols), row.flight_date.replace(day=1))
        ]
        network[row.origin].add(row.dest)
        network[row.dest].add(row.origin)
    return networks


def exact_pagerank(rows):
    rows = filter_valid_edges(rows)
    codes = sorted({code for row in rows for code in (row.origin, row.dest)})
    index = {code: i for i, code in enumerate(codes)}
    size = len(codes)
    counts = np.zeros((size, size))
    for row in rows:
        counts[index[row.dest], index[row.origin]] += 1
    departures = counts.sum(axis=0)
    transitions = np.where(departures > 0, counts / np.maximum(departures, 1), 1 / size)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transitions, np.full(size, 0.15 / size)
    )
    return [
        (c, n, pytest.approx(s, rel=2e-8)) for c, n, s in zip(codes, departures, scores)
    ]


def test_pagerank(flights):
    assert collect_sorted_tuples(pagerank.airport_pagerank(flights)) == exact_pagerank(
        flights.collect()
    )


def test_pagerank_on_long_directed_chain(spark):
    chain = make_flights(
        spark, [{"origin": f"A{i}", "dest": f"A{i + 1}"} for i in range(30)]
    )
    assert collect_sorted_tuples(pagerank.airport_pagerank(chain)) == exact_pagerank(
        chain.collect()
    )


def test_fewest_legs(flights, at_both_sizes):
    bfs_results = all_pairs_bfs(flights.collect())
    expected = [
        (s, t, legs)
        for s in bfs_results
        for t, (legs, _) in bfs_results[s].items()
        if legs
    ]
    assert collect_sorted_tuples(all_pairs.fewest_legs(flights)) == sorted(expected)


def test_betweenness(flights, at_both_sizes):
    bfs_results = all_pairs_bfs(flights.collect())
    expected = dict.fromkeys(bfs_results, 0.0)
    for from_source in bfs_results.values():
        for via, (legs_to, paths_to) in from_source.items():
            for target, (legs_from, paths_from) in bfs_results[via].items():
                if (
                    legs_to
                    and legs_from
                    and legs_to + legs_from == from_source[target][0]
                ):
                    expected[via] += paths_to * paths_from / from_source[target][1]
    assert dict(
        collect_sorted_tuples(all_pairs.airport_betweenness(flights))
    ) == pytest.approx(expected)


def test_join_and_array_implementations_match_on_stored_table(spark, request):
    flights = read_flights(spark, data_dir("sf0.001"))
    legs = collect_sorted_tuples(all_pairs.fewest_legs(flights))
    betweenness = all_pairs.airport_betweenness(flights)
    betweenness = dict(betweenness.collect())
    request.getfixturevalue("as_if_huge")
    assert collect_sorted_tuples(all_pairs.fewest_legs(flights)) == legs
    assert dict(all_pairs.airport_betweenness(flights).collect()) == pytest.approx(
        betweenness
    )


def test_connected_components(flights, at_both_sizes):
    expected = []
    for network_key, neighbours in build_monthly_adjacency(
        flights.collect(), "carrier"
    ).items():
        for airport in neighbours:
            component = breadth_first_search(neighbours, airport)
            expected.append((*network_key, airport, min(component), len(component)))
    assert collect_sorted_tuples(
        structure.carrier_network_components(flights)
    ) == sorted(expected)


def test_long_chain_is_single_component(spark):
    codes = [f"A{number:03d}" for number in random.Random(1).sample(range(300), 300)]
    chain = make_flights(
        spark, [{"origin": a, "dest": b} for a, b in zip(codes, codes[1:])]
    )
    actual = structure.carrier_network_components(chain).select(
        "component", "component_size"
    )
    assert collect_sorted_tuples(actual) == [("A000", 300)] * 300


def test_core_numbers(flights, at_both_sizes):
    expected = []
    for (month,), neighbours in build_monthly_adjacency(flights.collect()).items():
        remaining, core = set(neighbours), 0
        while remaining:
            degree, airport = min(
                (len(neighbours[code] & remaining), code) for code in remaining
            )
            core = max(core, degree)
            remaining.remove(airport)
            expected.append((month, airport, len(neighbours[airport]), core))
    assert collect_sorted_tuples(structure.airport_core_numbers(flights)) == sorted(
        expected
    )


def test_least_delay_paths(flights, at_both_sizes):
    rows = filter_valid_edges(flights.collect(), "arr_delay")
    delays = defaultdict(list)
    for row in rows:
        delays[row.origin, row.dest].append(max(row.arr_delay, 0))
    min_delays = {}
    queue = [(0.0, find_busiest_origin(rows))]
    while queue:
        total, airport = heapq.heappop(queue)
        if airport not in min_delays:
            min_delays[airport] = total
            for origin, dest in delays:
                if origin == airport:
                    heapq.heappush(queue, (total + np.mean(delays[origin, dest]), dest))

    actual = {row.airport: row for row in paths.least_delay_paths(flights).collect()}
    assert {
        airport: row.total_delay for airport, row in actual.items()
    } == pytest.approx(min_delays)
    for airport in actual:
        path = [airport]
        while actual[path[0]].previous_airport is not None and len(path) <= len(actual):
            path.insert(0, actual[path[0]].previous_airport)
        assert path[0] == find_busiest_origin(rows)
        cost = sum(np.mean(delays[route]) for route in zip(path, path[1:]))
        assert cost == pytest.approx(min_delays[airport])


def test_earliest_arrivals(flights, at_both_sizes):
    rows = filter_valid_edges(flights.collect(), "flight_date", "block_minutes")
    rows = [
        row
        for row in rows
        if row.dep_time not in INVALID_TIMES and row.block_minutes > 0
    ]
    source, expected = find_busiest_origin(rows), []
    for start in {row.flight_date for row in rows if row.origin == source}:
        ready_at = {source: 0}
        for row in sorted(rows, key=lambda row: (row.flight_date, row.dep_time)):
            hours = (row.flight_date - start).days * 24 + int(row.dep_time[:2])
            dep_minute = hours * 60 + int(row.dep_time[2:])
            arr_minute = dep_minute + row.block_minutes
            if dep_minute >= ready_at.get(row.origin, np.inf) and arr_minute <= 4320:
                ready_at[row.dest] = min(
                    ready_at.get(row.dest, np.inf), arr_minute + 45
                )
        expected += [
            (start, code, minute - 45)
            for code, minute in ready_at.items()
            if code != source
        ]
    assert collect_sorted_tuples(journeys.earliest_arrivals(flights)) == sorted(
        expected
    )


def test_midnight_departure_also_counts_for_next_day(spark):
    flights = make_flights(
        spark, [{"dep_time": "2400"}, {"flight_date": date(2024, 3, 9)}]
    )
    assert collect_sorted_tuples(journeys.earliest_arrivals(flights)) == [
        (date(2024, 3, 8), "ORD", 1500),
        (date(2024, 3, 9), "ORD", 60),
    ]


def test_multi_city_tours(flights):
    rows = filter_valid_edges(flights.collect(), "flight_date", "leg_delay")
    tours, best = {(r.flight_date, r.leg_delay, (r.origin, r.dest)) for r in rows}, {}
    for legs in range(2, 6):
        tours = {
            (start, total + row.leg_delay, (*stops, row.dest))
            for start, total, stops in tours
            for row in rows
            if row.origin == stops[-1]
            and (row.flight_date - start).days == 2 * (legs - 1)
        }
        for start, total, stops in sorted(tours):
            best.setdefault((stops[0], start, legs), (total, list(stops)))
    assert any(legs == 5 for _, _, legs in best)
    assert collect_sorted_tuples(journeys.multi_city_tours(flights)) == sorted(
        (*k, *v) for k, v in best.items()
    )


def compute_modularity(rows, get_community):
    edges = [
        (get_community(row.origin), get_community(row.dest))
        for row in filter_valid_edges(rows)
    ]
    volumes = Counter(community for edge in edges for community in edge).values()
    internal_count = sum(a == b for a, b in edges)
    return internal_count / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes
    )


def test_communities_have_higher_modularity_than_regions(spark):
    input_dir = data_dir("sf0.01")
    rows = read_flight_rows(input_dir)
    labels = dict(
        collect_sorted_tuples(
            communities.airport_communities(read_flights(spark, input_dir))
        )
    )
    regions = dict(
        collect_sorted_tuples(
            read_table(spark, input_dir, "airports").select("airport", "region_code")
        )
    )
    assert labels.keys() == {
        code for row in filter_valid_edges(rows) for code in (row.origin, row.dest)
    }
    assert all(labels[label] == label <= airport for airport, label in labels.items())
    assert (
        compute_modularity(rows, labels.get)
        > compute_modularity(rows, lambda c: regions.get(c) or (c,)) + 0.1
    )


def test_communities_split_at_low_weight_edges(spark, at_both_sizes):
    routes = ["AB", "BC", "CA", "DE", "EF", "FD"] * 5 + ["CD", "XY", "ZZ"]
    flights = make_flights(spark, [{"origin": a, "dest": b} for a, b in routes])
    assert collect_sorted_tuples(communities.airport_communities(flights)) == list(
        zip("ABCDEFXY", "AAADDDXX")
    )
