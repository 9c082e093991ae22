"""Test the physical plan properties that the jobs rely on to scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from flightlens.analytics import delays, estimates, itineraries
from flightlens.network import all_pairs
from flightlens.operators.joins import (
    JoinSide,
    drop_superseded,
    join_expanding,
    join_lookup,
    measure,
)
from flightlens.plans.catalog import discover_plans
from flightlens.session import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY, overridden
from flightlens.sources.flight_files import read_flight_files
from flightlens.sources.tables import read_flights, read_table
from flightlens.streaming.once import TripLookups
from tests.support import data_dir, collect_sorted_tuples


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def query(spark, name):
    return discover_plans()[name].run(spark, data_dir("sf0.01"))


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "name",
    [
        "airport_pareto",
        "airport_peak_load",
        "best_stopover_hubs",
        "best_two_leg_itineraries",
        "carrier_head_to_head",
        "connect_legs",
        "hub_connection_counts",
        "lowest_total_delay_itineraries",
        "monthly_top_airports",
        "single_carrier_trips",
        "top_itinerary_choices",
        "approx_trip_reach",
    ],
)
def test_plan_has_single_scan_and_no_cross_join_or_python_udf(spark, final_plan, name):
    plan = final_plan(query(spark, name))
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize("name", ["best_two_leg_itineraries", "top_itinerary_choices"])
def test_both_legs_share_one_shuffle_read(spark, final_plan, name):
    assert not re.search("ReusedExchange|Union", final_plan(query(spark, name)))


def test_hub_shuffle_excludes_helper_columns(spark, capsys):
    query(spark, "top_itinerary_choices").explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    expected = ["hub", "leg1_date", "leg", "airport", "delay", "hhmm"]
    assert [re.findall(r"(\w+)#", columns) for columns in exchange_inputs[:-1]] == [
        expected,
        expected,
    ]


def test_expanding_self_join_matches_plain_join(spark, at_both_sizes):
    rows = [(key, value) for key in ("a", "", None) for value in (1, 1, 2, 3, None)]
    df = spark.createDataFrame([*rows, ("lone", 1)], "key string, value int")
    value = col("value")
    sides = JoinSide(df, value <= 2, [value.alias("a")]), JoinSide(
        df, value >= 2, [value.alias("b")]
    )
    left, right = (
        df.filter(side.condition).select("key", *side.columns) for side in sides
    )
    assert collect_sorted_tuples(
        join_expanding(*sides, ["key"])
    ) == collect_sorted_tuples(left.join(right, "key"))


def test_predicate_pushdown_and_column_pruning(spark, final_plan):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(query(spark, "carrier_ontime_counts"))
    assert "EqualTo(dep_delay,0.0), EqualTo(arr_delay,0.0)" in plan
    assert (
        "ReadSchema: struct<carrier:string,dep_delay:double,arr_delay:double>" in plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, final_plan):
    assert re.search(
        r"WindowGroupLimit.*Partial", final_plan(query(spark, "top_n_per_group"))
    )
    assert "TakeOrderedAndProject" in final_plan(query(spark, "top_n"))


@pytest.mark.parametrize(
    "analysis", [delays.route_carriers_by_delay, itineraries.best_two_leg_itineraries]
)
def test_input_lines_are_split_once(spark, ten_flights_dir, final_plan, analysis):
    assert (
        final_plan(analysis(read_flight_files(spark, ten_flights_dir))).count("split(")
        == 1
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_huge):
    df = spark.range(8000).withColumn("key", lit(0))
    lookup = measure(spark.range(10).select(col("id").cast("int").alias("key")))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = join_lookup(
            df.checkpoint(), lookup, ["key"], "inner", spread_by=["id"]
        )
        sizes = count_rows_per_partition(joined)
    assert sum(sizes) == 8000
    assert max(sizes) < 4000


def test_handles_hub_with_trillion_leg_pairs(spark):
    flights = spark.range(2_000_000).selectExpr(
        "if(id % 2 = 0, 'X', 'HUB') AS origin",
        "if(id % 2 = 0, 'HUB', 'Z') AS dest",
        "if(id % 2 = 0, DATE '2024-03-08', DATE '2024-03-10') AS flight_date",
        "if(id % 2 = 0, '0800', '1500') AS dep_time",
        "double(id) AS leg_delay",
    )
    top_trips = itineraries.best_two_leg_itineraries(flights, n=3).collect()
    assert itineraries.connect_legs(flights).first().pairs == 10**12
    assert sorted((row.rank, row.delay) for row in top_trips) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_high_degree_hub_is_spread_across_partitions(spark):
    flights = spark.range(2000).selectExpr(
        "if(id % 2 = 0, string(id), 'HUB') AS origin",
        "if(id % 2 = 0, 'HUB', string(id)) AS dest",
        "if(id % 2 = 0, DATE '2024-03-08', DATE '2024-03-10') AS flight_date",
        "if(id % 2 = 0, '0800', '1500') AS dep_time",
        "double(id) AS leg_delay",
    )
    trips = itineraries.best_two_leg_itineraries(flights)
    sizes = count_rows_per_partition(trips)
    assert sum(sizes) == trips.select("origin", "dest").distinct().count() == 1_000_000
    assert max(sizes) < 400_000


def test_join_groups_get_dedicated_partitions_by_size(spark):
    keys = [0] * 100 + [1, 10, 10, 11, 20, None]
    left = spark.createDataFrame(enumerate([*keys, 30]), "a int, key int")
    right = spark.createDataFrame(enumerate([*keys, 40]), "b int, key int")
    key_bucket = floor(col("key") / 10)
    with overridden(spark, {MAX_GROUP_ROWS_KEY: "2000"}):
        joined = join_expanding(left, right, ["key"], apart_by=key_bucket)
        assert join_expanding(
            left, right.limit(0), ["key"], apart_by=key_bucket
        ).isEmpty()
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        left.join(right, "key")
    )
    partition_ids, buckets, sizes = zip(
        *joined.groupBy(spark_partition_id(), key_bucket).count().collect()
    )
    assert len(set(partition_ids)) == len(partition_ids)
    assert sorted(buckets) == [0] * 6 + [1, 2]
    assert max(sizes) < sum(sizes) / 3


def test_carrier_pairs_are_spread_across_partitions(spark):
    sizes = count_rows_per_partition(
        estimates.estimate_carrier_overlap(read_flights(spark, data_dir("sf0.001")))
    )
    assert max(sizes) < sum(sizes) / 4


def test_bfs_spreads_hub_messages_and_filters_visited_without_shuffle(
    spark, final_plan, as_if_huge
):
    spokes = spark.range(100).selectExpr("string(id) AS origin", "'HUB' AS dest")
    routes = measure(spokes.union(spokes.select("dest", "origin")).checkpoint())
    levels = all_pairs.compute_bfs_levels(routes)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sizes = count_rows_per_partition(
            all_pairs.send_messages(levels[1], routes, searches=101)
        )
    assert sum(sizes) == 100 * 100 + 100
    assert max(sizes) < sum(sizes) / 2
    assert "Exchange" not in final_plan(
        all_pairs.filter_unvisited(levels[2], levels[:2])
    )


@pytest.mark.parametrize(("limit", "sorts"), [("1000", False), ("100", True)])
def test_drop_superseded_sorts_only_when_updates_exceed_task_limit(
    spark, final_plan, limit, sorts
):
    old_rows = [(key, 1) for key in (*range(1000), 5, 500, None)]
    new_rows = [(key, 2) for key in (*range(100), 7, None)] + [(600, 1)]
    existing, updates = (
        spark.createDataFrame(rows, "key int, version int")
        for rows in (old_rows, new_rows)
    )
    conf = {
        MAX_BROADCAST_BYTES_KEY: limit,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, conf):
        result = drop_superseded(existing, updates, ["key"], "version")
        assert ("Sort" in final_plan(result)) == sorts
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        existing.filter("key IS NULL OR key >= 100")
    )


def test_small_batch_does_not_shuffle_large_store(spark, final_plan, tmp_path):
    store = read_table(spark, data_dir("sf0.01"), "itinerary_store")
    requests = store.limit(1).select(lit(1).alias("request_id"), "comp").checkpoint()
    with overridden(spark, {MAX_BROADCAST_BYTES_KEY: "1000"}):
        job = TripLookups(spark, str(tmp_path), store)
        match_plan, lookup_plan = map(
            final_plan, (job.matching_trips(requests), job.look_up(requests))
        )
    assert "FileScan" in match_plan and "FileScan" not in lookup_plan
    assert "Exchange hashpartitioning" not in match_plan + lookup_plan


@pytest.mark.parametrize(
    "name",
    [
        "missed_connections",
        "rebook_cancelled_flights",
        "earliest_arrivals",
        "airport_communities",
    ],
)
def test_intermediate_tables_are_removed(spark, odd_dir, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    assert discover_plans()[name].run(spark, odd_dir).count()
    assert set(checkpoint_dir.iterdir()) == entries_before
