"""Test shared directories, text outputs and keyed tables, with a focus on interrupted writes."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, to_date, when

from flightlens.operators import joins
from flightlens.session import MAX_BROADCAST_BYTES_KEY, overridden
from flightlens.sinks.keyed_table import KeyedTable
from flightlens.sinks.period_table import PeriodTable
from flightlens.sinks.text import write_key_value_text, write_report
from flightlens.sources.key_value import read_key_value_text, read_report
from flightlens.storage.folders import temporary_path
from flightlens.storage.workspace import new_scratch_path, get_shared_dir
from tests.support import read_text_lines, collect_sorted_tuples

SCHEMA = "key string, value int"
PERIOD = ["2024-03-07"]


def make_failing_df(spark):
    value = when(col("id") < 900, 1).otherwise(raise_error("stopped"))
    return spark.range(1000).select(
        col("id").cast("string").alias("key"), value.alias("value")
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_path_deletes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with temporary_path(spark, str(tmp_path), "table") as path:
        spark.range(3).write.parquet(path)
    assert [entry.name for entry in tmp_path.iterdir()] == ["kept.txt"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_key_value_text_round_trip(spark, tmp_path):
    rows = [("", ""), (' "quoted" ', "a\tb "), ("ż", "1")]
    df = spark.createDataFrame(rows, "key string, value string")
    write_key_value_text(df, "key", "value", f"{tmp_path}/out")
    assert collect_sorted_tuples(read_key_value_text(spark, f"{tmp_path}/out")) == rows


def test_report_is_written_as_single_sorted_file(spark, tmp_path):
    rows = [(position, f"k\t{-position}", str(position)) for position in range(1, 51)]
    report_df = spark.createDataFrame(
        rows[::-1], "position long, key string, value string"
    )
    write_report(report_df, f"{tmp_path}/report")
    assert len(list((tmp_path / "report").glob("part-*"))) == 1
    assert read_text_lines(tmp_path / "report") == [
        f"{key}\t{value}" for _, key, value in rows
    ]
    assert collect_sorted_tuples(read_report(spark, f"{tmp_path}/report")) == rows
    with pytest.raises(FileExistsError):
        write_report(report_df, f"{tmp_path}/report")


def test_failed_text_write_leaves_no_output(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        write_key_value_text(make_failing_df(spark), "key", "value", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["key"], compact_after=3)
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([("a", 1), ("b", 2), ("n", None)], SCHEMA))
    return table


def test_upsert_keeps_latest_value_per_key(spark, table, at_both_sizes):
    table.upsert(spark.createDataFrame([("b", 9), ("c", 7)], SCHEMA))
    table.upsert(spark.createDataFrame([("b", None)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1),
        ("b", None),
        ("c", 7),
        ("n", None),
    ]


@pytest.fixture
def one_period(spark, tmp_path):
    table = PeriodTable(spark, str(tmp_path), SCHEMA, ["key"], to_date(lit(*PERIOD)))
    table.upsert(
        0, PERIOD, spark.createDataFrame([("a", 1), ("b", 2), ("n", None)], SCHEMA)
    )
    return table


def test_deleted_keys_are_absent_until_reinserted(spark, one_period):
    row_a, row_c = (spark.createDataFrame([(key, 5)], SCHEMA) for key in "ac")
    one_period.upsert(1, PERIOD, row_c, removed=row_a)
    assert collect_sorted_tuples(one_period.read()) == [("b", 2), ("c", 5), ("n", None)]
    one_period.upsert(2, PERIOD, row_a, removed=row_c)
    assert collect_sorted_tuples(one_period.read()) == [("a", 5), ("b", 2), ("n", None)]


def test_rows_marked_as_new_can_be_updated_later(spark, one_period):
    updates = spark.createDataFrame([("a", 5), ("c", 5)], SCHEMA)
    one_period.upsert(1, PERIOD, updates, is_new=col("key") == "c")
    one_period.upsert(2, PERIOD, spark.createDataFrame([("c", 6)], SCHEMA))
    assert collect_sorted_tuples(one_period.read()) == [
        ("a", 5),
        ("b", 2),
        ("c", 6),
        ("n", None),
    ]


def test_read_merges_large_changes_with_small_snapshot(spark, table):
    rows = [("a", 0), *((f"k{number:03d}", number) for number in range(1000))]
    table.upsert(spark.createDataFrame(rows, SCHEMA))
    with overridden(spark, {MAX_BROADCAST_BYTES_KEY: "1000"}):
        assert collect_sorted_tuples(table.read()) == sorted(
            [*rows, ("b", 2), ("n", None)]
        )


@pytest.mark.parametrize("limit", ["1000", "-1"])
def test_bulk_changes_are_not_scanned_for_size_estimation(
    spark, table, monkeypatch, limit
):
    unchanged = [(None, 1), ("", 2), ("twice", 3), ("twice", 3)]
    changes = [(None, 0), *((f"k{number}", number) for number in range(5000))]
    table.replace(spark.createDataFrame([*unchanged, ("k1", -1), ("k1", -1)], SCHEMA))
    table.upsert(spark.createDataFrame(changes, SCHEMA))
    measured_files = []
    original_measure = joins.measure

    def spy_measure(df):
        measured_files.extend(df.inputFiles())
        return original_measure(df)

    monkeypatch.setattr(joins, "measure", spy_measure)
    with overridden(spark, {MAX_BROADCAST_BYTES_KEY: limit}):
        assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
            spark.createDataFrame(unchanged + changes, SCHEMA)
        )
    assert measured_files and all("-snapshot-" in file for file in measured_files)


def test_failed_upsert_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_tuples(table.read())
    with pytest.raises(Exception, match="stopped"):
        table.upsert(make_failing_df(spark), label="broken")
    assert collect_sorted_tuples(table.read()) == rows_before
    assert table.last_label() == ""


def test_files_without_commit_marker_are_ignored(spark, table):
    orphan_path = f"{table.path}/0000000001-changes--orphan"
    spark.createDataFrame([("a", 99)], SCHEMA).write.parquet(orphan_path)
    table.upsert(spark.createDataFrame([("b", 3)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 3), ("n", None)]


def test_compaction_preserves_rows_label_and_open_readers(spark, table):
    pre_compaction_df = table.read()
    for value in range(3):
        table.upsert(
            spark.createDataFrame([("a", value)], SCHEMA), label=f"write{value}"
        )
    assert all("snapshot" in file for file in table.read().inputFiles())
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("b", 2), ("n", None)]
    assert table.last_label() == "write2"
    assert collect_sorted_tuples(pre_compaction_df) == [("a", 1), ("b", 2), ("n", None)]


def test_period_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, SCHEMA)

    table = PeriodTable(spark, f"{tmp_path}/table", SCHEMA, ["key"], to_date("key"), 1)
    days = ["1969-12-31", "2024-03-08"]
    table.upsert(0, days, make_df((days[0], 1), (days[1], 1)))
    orphan_df = make_df((days[0], 99)).withColumn("change", lit("upsert"))
    orphan_df.write.parquet(
        f"{table.path}/period={days[0]}/write=0000000001-changes-orphan"
    )
    for value in (2, 3):
        table.upsert(1, days[1:], make_df((days[1], value)))
    assert collect_sorted_tuples(table.read()) == [(days[0], 1), (days[1], 2)]
    assert collect_sorted_tuples(table.read(days[1:])) == [(days[1], 2)]
