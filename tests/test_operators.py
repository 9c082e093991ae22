"""Compare the generic operators with brute-force results on generated data."""

from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, repeat, when

from flightlens.operators import distributions, joins, ranges, ranking
from flightlens.operators.sequences import order_within_groups
from flightlens.operators.upsert import upsert_by_key
from tests.support import fast_hypothesis_settings, collect_sorted_tuples

keys = st.sampled_from(["hot", "hot", "hot", "cold"])
weights = st.integers(1, 3)


@fast_hypothesis_settings
@given(
    st.lists(st.tuples(keys | st.none(), st.none() | st.integers(0, 9)), min_size=20)
)
def test_look_back_matches_with_and_without_slicing(spark, at_both_sizes, pairs):
    rows = [(key, pos, value) for pos, (key, value) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "key string, at long, value long")
    result = order_within_groups(df, ["key"], [desc("at")]).look_back(
        totals={"total": col("value")}, latest={"nearest": col("value")}
    )
    expected = []
    for key, pos, _ in rows:
        preceding = [
            v
            for k, other_pos, v in rows
            if k == key and other_pos > pos and v is not None
        ]
        expected.append((pos, sum(preceding), preceding[0] if preceding else None))
    assert (
        collect_sorted_tuples(result.rows.select("at", "total", "nearest")) == expected
    )


def test_look_back_forward_fills_across_slices(spark, as_if_huge):
    sequences = order_within_groups(spark.range(1000), [], ["id"])
    result = sequences.look_back(latest={"mark": when(col("id") == 3, "seen")})
    assert sequences.is_sliced
    assert result.rows.filter("mark = 'seen'").count() == 996


@pytest.mark.parametrize(
    ("items", "head"), [(0, None), (4, 0), (5, 1), (6, 1), (15, 3)]
)
def test_pareto_head_is_top_20_percent_rounded_down(spark, items, head):
    df = spark.range(items).withColumn("score", lit(1).cast("long"))
    split = distributions.pareto_split(df, [], "score")
    ranked = distributions.rank_head_tail(df, "score", ["id"])
    assert [row.head_total for row in split.collect()] == (
        [] if head is None else [head]
    )
    assert collect_sorted_tuples(
        distributions.head_tail_shares(ranked, "score")
    ) == collect_sorted_tuples(split)


def test_head_fraction_avoids_float_rounding_error(spark):
    df = spark.range(100).withColumn("score", lit(1))
    assert distributions.pareto_split(df, [], "score", 0.29).first().head_total == 29


@fast_hypothesis_settings
@given(st.lists(st.integers(1, 6), min_size=1), st.sampled_from([1, 37]))
def test_pareto_curve(spark, scores, copies):
    scores = sorted(scores * copies, reverse=True)
    df = spark.createDataFrame([(score,) for score in scores], "score long")
    heads = {
        percent: scores[: percent * len(scores) // 100] for percent in range(1, 101)
    }
    assert collect_sorted_tuples(distributions.pareto_curve(df, "score")) == [
        (
            percent,
            len(head),
            sum(head),
            sum(head) / sum(scores),
            min(head, default=None),
        )
        for percent, head in heads.items()
    ]


@fast_hypothesis_settings
@given(st.dictionaries(st.tuples(keys, st.integers(-12, 12)), weights, min_size=10))
def test_sliding_sums_span_block_boundaries(spark, point_weights):
    rows = sorted((key, pos, weight) for (key, pos), weight in point_weights.items())
    df = spark.createDataFrame(rows, "key string, at long, weight long")
    frames = {
        "behind": ranges.SumFrame("weight", -5, -2),
        "ahead": ranges.SumFrame("weight", 0, 4),
    }

    def sum_frame(key, pos, frame):
        return sum(
            point_weights.get((key, pos + offset), 0)
            for offset in range(frame.first, frame.last + 1)
        )

    expected = [
        (*row, *(sum_frame(*row[:2], f) for f in frames.values())) for row in rows
    ]
    assert (
        collect_sorted_tuples(ranges.add_sliding_sums(df, ["key"], "at", frames))
        == expected
    )


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(keys, st.integers(-80, 150), st.integers(0, 4), weights), min_size=40
    ),
    st.lists(
        st.tuples(
            keys,
            st.integers(-80, 20),
            st.integers(-10, 150),
            st.integers(0, 4),
            weights,
        ),
        min_size=10,
    ),
)
def test_count_lower_in_range_matches_brute_force(spark, points, probes):
    counts = ranges.count_lower_in_range(
        spark.createDataFrame(
            points, "key string, position long, value long, weight long"
        ),
        spark.createDataFrame(
            probes, "key string, first long, last long, value long, weight long"
        ),
        ["key"],
        longest_range=136,
    )
    expected = {}
    for (key, pos, value, weight), (
        probe_key,
        first,
        last,
        threshold,
        probe_weight,
    ) in product(points, probes):
        if key == probe_key and first <= pos <= last and value < threshold:
            expected[key] = expected.get(key, 0) + weight * probe_weight
    assert dict(collect_sorted_tuples(counts.filter("pairs > 0"))) == expected


def test_long_interval_keeps_session_open(spark):
    intervals = [(0, 20), (2, 3), (10, 11), (22, 22), (25, 26)]
    df = spark.createDataFrame(intervals, "start long, end long").withColumn(
        "key", lit("k")
    )
    sessions = ranges.sessionize_intervals(df, ["key"], "start", "end", max_gap=2)
    assert [
        run for _, run in collect_sorted_tuples(sessions.select("start", "run"))
    ] == [1, 1, 1, 1, 2]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, at_both_sizes, how):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id") % 50)
    df = spark.range(300).select(key.alias("key"), "id")
    lookup = spark.range(0, 50, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined = joins.join_lookup(
        df, joins.measure(lookup), ["key"], how, spread_by=["id"]
    )
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        df.join(lookup, "key", how)
    )


def test_measured_size_accounts_for_string_length(spark):
    table = joins.measure(spark.range(1000).select(repeat(lit("x"), 100_000)))
    assert table.rows == 1000
    assert not table.is_small


def test_upsert_inserts_updates_and_preserves_rows(spark):
    existing = spark.createDataFrame(
        [("a", 1), ("b", 2), ("d", 4)], "key string, value int"
    )
    updates = spark.createDataFrame(
        [("b", 9, 1), ("b", 6, 2), ("c", 7, 1), ("d", None, 1)],
        "key string, value int, at int",
    )
    upserted = upsert_by_key(existing, updates, ["key"], ["at"])
    assert collect_sorted_tuples(upserted) == [
        ("a", 1),
        ("b", 6),
        ("c", 7),
        ("d", None),
    ]
    assert collect_sorted_tuples(
        upsert_by_key(upserted, updates, ["key"], ["at"])
    ) == collect_sorted_tuples(upserted)


def test_sort_with_position_returns_sorted_rows(spark, at_both_sizes):
    df = spark.range(40).withColumns({"group": col("id") % 2, "s": col("id") % 5})
    rows = ranking.sort_with_position(
        df, ["group"], "s", ["id"], ascending=False
    ).collect()
    assert rows == sorted(rows, key=lambda row: (row.group, -row.s, row.id))
    assert [row.position for row in rows] == [*range(1, 21)] * 2
