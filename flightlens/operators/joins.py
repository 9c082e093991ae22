"""Joins that broadcast tables measured to be small, and otherwise salt skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from flightlens.functions.keys import prepend_key_hash
from flightlens.session import (
    get_max_broadcast_bytes,
    get_max_group_rows,
    get_partition_count,
)
from flightlens.storage.workspace import checkpoint

# Row size is one word, plus one word per column, plus the padded variable-length values.
_WORD_BYTES = 8
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class SizedTable:
    """A materialized table whose size was measured rather than estimated."""

    df: DataFrame
    rows: int
    size_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table fits the session's broadcast limit."""
        return self.size_bytes <= get_max_broadcast_bytes(self.df.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The table with a broadcast hint if it is small, or a sort-merge hint otherwise."""
        return broadcast(self.df) if self.is_small else self.df.hint("merge")


def measure(df: DataFrame) -> SizedTable:
    """Count the rows and in-memory bytes of a table that is cheap to read again."""
    variable_lengths = [
        zeroifnull(octet_length(df[field.name].cast("string"))) + _WORD_BYTES
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    row_bytes = sum(variable_lengths, lit(_WORD_BYTES * (len(df.columns) + 1)))
    row_count, size_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return SizedTable(df, row_count, size_bytes or 0)


def checkpoint_with_size(df: DataFrame) -> SizedTable:
    """Checkpoint ``df`` and measure the result."""
    return measure(checkpoint(df))


def prefilter_by_keys(
    table: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` during its scan with a broadcast semi-join on the keys of ``filter_df``.

    Returns ``table`` unfiltered if the distinct keys are too large to broadcast.
    """
    filter_keys = checkpoint_with_size(filter_df.select(*keys).distinct())
    if not filter_keys.is_small:
        return table
    return table.join(filter_keys.join_side, list(keys), "left_semi")


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], row_weight: int
) -> DataFrame:
    """Return the keys with too many rows for one task, each with its salt count in ``_salts``.

    The result is limited to the largest keys, ten per partition, so it is safe to broadcast.
    Any other key has less than a tenth of an average partition's rows and needs no salt.
    """
    spark = rows.sparkSession
    max_rows = get_max_group_rows(spark)
    num_partitions = get_partition_count(spark)
    weighted_count = count("*") * row_weight
    key_counts = rows.groupBy(struct(*keys).alias("_key")).agg(
        weighted_count.alias("_rows")
    )
    skewed_keys = (
        key_counts.filter(col("_rows") > max_rows)
        .orderBy(desc("_rows"))
        .limit(10 * num_partitions)
    )
    num_salts = least(ceil(col("_rows") / max_rows), lit(num_partitions))
    return checkpoint(skewed_keys.select("_key", num_salts.alias("_salts")))


def join_lookup(
    rows: DataFrame,
    lookup: SizedTable,
    keys: Sequence[str],
    how: Literal["inner", "left"],
    spread_by: Sequence[str],
    census: DataFrame | None = None,
    census_weight: int = 1,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    A small lookup is broadcast. Otherwise the rows of each skewed key are salted with a hash of
    ``spread_by``, and only the lookup rows of those keys are replicated for each salt. Skew is
    detected on ``census``, any table with the same keys that is cheaper to read than ``rows``;
    each of its rows represents ``census_weight`` rows of the result.
    """
    if lookup.is_small:
        return rows.join(lookup.join_side, list(keys), how)
    skewed_keys = broadcast(
        _find_skewed_keys(rows if census is None else census, keys, census_weight)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", struct(*keys)).join(
            skewed_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    replicated_lookup = add_salt(lookup.df, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _can_use_hash_join(build_side: SizedTable, stream_side: SizedTable) -> bool:
    """Apply Spark's shuffle hash join rule to measured sizes.

    The build side must be much smaller than the stream side, and small per partition.
    """
    spark = build_side.df.sparkSession
    partition_bytes = build_side.size_bytes / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        3 * build_side.size_bytes <= stream_side.size_bytes
        and partition_bytes <= get_max_broadcast_bytes(spark)
    )


def drop_superseded(
    rows: DataFrame,
    writes: DataFrame,
    keys: Sequence[str],
    version: str,
    many_writes: bool = False,
) -> DataFrame:
    """Drop the ``rows`` whose key has a higher ``version`` in ``writes``.

    Both are materialized tables with few rows per key. Neither is shuffled if the keys of either
    are small enough to broadcast. Set ``many_writes`` to skip measuring writes known to be large.
    """
    write_versions = writes.select(*keys, version)
    sized_writes = None if many_writes else measure(write_versions)
    if sized_writes and sized_writes.is_small:
        hinted_writes = sized_writes.join_side
    elif (sized_row_keys := measure(rows.select(*keys))).is_small:
        hinted_writes = broadcast(
            write_versions.join(sized_row_keys.join_side, list(keys), "left_semi")
        )
    elif sized_writes and _can_use_hash_join(sized_writes, sized_row_keys):
        # Each task holds only its partition of the writes and streams the rows without sorting.
        hinted_writes = write_versions.hint("shuffle_hash")
    else:
        hinted_writes = write_versions.hint("merge")
    left_keys, right_keys = (
        [col(f"{side}.{key}") for key in keys] for side in ("row", "write")
    )
    key_conditions = [
        a == b
        for a, b in zip(prepend_key_hash(*left_keys), prepend_key_hash(*right_keys))
    ]
    is_newer = col(f"write.{version}") > col(f"row.{version}")
    return rows.alias("row").join(
        hinted_writes.alias("write"), [*key_conditions, is_newer], "left_anti"
    )


@dataclass(frozen=True, eq=False)
class JoinSide:
    """One side of a join: the join keys and ``columns`` of ``rows``, filtered by ``condition``."""

    rows: DataFrame
    condition: Column
    columns: Sequence[Column | str]


def _union_sides(
    left: DataFrame | JoinSide, right: DataFrame | JoinSide, keys: Sequence[str]
) -> DataFrame:
    """Union both sides, packing their non-key columns into ``_left`` and ``_right`` structs."""
    left, right = (
        (
            side
            if isinstance(side, JoinSide)
            else JoinSide(side, lit(True), side.drop(*keys).columns)
        )
        for side in (left, right)
    )
    left_struct = when(left.condition, struct(*left.columns)).alias("_left")
    right_struct = when(right.condition, struct(*right.columns)).alias("_right")
    if left.rows is right.rows:
        return left.rows.filter(left.condition | right.condition).select(
            *keys, left_struct, right_struct
        )
    left_rows = left.rows.filter(left.condition).select(*keys, left_struct)
    right_rows = right.rows.filter(right.condition).select(*keys, right_struct)
    return left_rows.unionByName(right_rows, allowMissingColumns=True)


def _repartition_by_output_size(
    blocks: DataFrame, sides: DataFrame, keys: Sequence[str], partition_value: Column
) -> DataFrame:
    """Give each ``partition_value`` dedicated tasks, in proportion to its join output size."""
    spark = blocks.sparkSession
    output_sizes = sides.groupBy(*keys).agg(
        (count("_left") * count("_right")).alias("_rows")
    )
    tasks_needed = least(
        ceil(F.sum("_rows") / get_max_group_rows(spark)),
        lit(get_partition_count(spark)),
    )
    task_counts = dict(
        output_sizes.filter(col("_rows") > 0)
        .groupBy(partition_value)
        .agg(tasks_needed)
        .collect()
    )
    if not task_counts:
        return blocks

    def lookup_by_partition(values: list[int]) -> Column:
        return map_from_arrays(lit(list(task_counts)), lit(values))[partition_value]

    *offsets, total_tasks = accumulate(task_counts.values(), initial=0)
    task_id = lookup_by_partition(offsets) + pmod(
        F.hash(*keys, "_start"), lookup_by_partition(list(task_counts.values()))
    )
    return blocks.repartitionById(total_tasks, task_id)


def join_expanding(
    left: DataFrame | JoinSide,
    right: DataFrame | JoinSide,
    keys: Sequence[str],
    apart_by: Column | None = None,
    colocated: bool = False,
) -> DataFrame:
    """Inner-join two pre-aggregated sides whose output is far larger than either input.

    Adaptive execution sizes partitions by input and would run such a join in a handful of tasks.
    Here each key's rows are collected into arrays, split into blocks of bounded output size and
    repartitioned before being exploded. The caller's aggregation must bound the rows per key, for
    example to one per airport. Two :class:`JoinSide` instances over the same table are read in a
    single scan. Set ``colocated`` if that table is already partitioned by the keys.

    ``apart_by`` is a non-null, low-cardinality expression of the keys, such as a week. Each task
    then produces rows for one value only, so a write partitioned by that value needs no shuffle.
    This requires counting the sides first, so they should be materialized.
    """
    sides = _union_sides(left, right, keys).dropna(subset=list(keys))
    spark = sides.sparkSession
    max_block_output = get_max_group_rows(spark) // _BLOCKS_PER_TASK
    block_size = greatest((max_block_output / size("_right")).cast("int"), lit(1))
    # Sort so that the blocks are deterministic across task retries.
    sorted_left = when(size("_left") > block_size, sort_array("_left")).otherwise(
        col("_left")
    )
    blocks = (
        (sides if colocated else sides.repartition(*keys))
        .groupBy(*keys)
        .agg(
            collect_list("_left").alias("_left"), collect_list("_right").alias("_right")
        )
        .filter((size("_left") > 0) & (size("_right") > 0))
        .withColumn("_left", sorted_left)
        .withColumn("_start", explode(sequence(lit(1), size("_left"), block_size)))
        .withColumn("_left", F.slice("_left", col("_start"), block_size))
    )
    if apart_by is None:
        repartitioned = blocks.repartition(get_partition_count(spark), *keys, "_start")
    else:
        repartitioned = _repartition_by_output_size(
            blocks, sides, keys, apart_by.cast("string")
        )
    return (
        repartitioned.select(*keys, inline("_left"), "_right")
        .select("*", inline("_right"))
        .drop("_right")
    )
