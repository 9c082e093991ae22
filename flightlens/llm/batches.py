"""Run NumPy code over a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.llm.arrays import lengths_to_offsets, find_run_offsets
from flightlens.llm.frames import eager_shuffle_cleanup

BatchColumns = Sequence[np.ndarray | pa.Array | list]
Value = TypeVar("Value")

SLICE_BYTES = 1 << 19
_BLOCK_SIZE = 2048
_BLOCKS_PER_BATCH = 64
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to Python strings, replacing invalid UTF-8 with U+FFFD."""
    byte_strings = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [raw.decode("utf-8", "replace") for raw in byte_strings]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list column and their offsets."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries about every ``slice_bytes`` bytes of ``text``, if present."""
    for batch in batches:
        cumulative_bytes = np.zeros(batch.num_rows, np.int64)
        if "text" in batch.schema.names:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
        offsets = find_run_offsets(cumulative_bytes // slice_bytes)
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` receives small batches and yields lists of columns.

    Spark's default text batches can reach 64 MB and use off-heap buffers that executors are slow
    to release. The batch size is therefore set to 4 MB unless the session already configures it.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_slice_batches(batches, slice_bytes)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused and would otherwise retain this task's peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


@contextmanager
def shared_with_tasks(
    spark: SparkSession, value: Value
) -> Iterator[Callable[[], Value]]:
    """Broadcast a value containing large arrays and yield a getter for tasks to call.

    Arrays captured in a task closure would be copied several times and never released. The
    broadcast is destroyed on exit, so dependent results must be materialized inside the block.
    """
    buffers = []
    # Broadcasts cannot serialize this package's classes, so broadcast only the array buffers.
    pickled_value = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    broadcast_buffers = spark.sparkContext.broadcast(buffers)
    try:
        yield lambda: pickle.loads(pickled_value, buffers=broadcast_buffers.value)
    finally:
        broadcast_buffers.destroy()


def sum_over_batches(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> DataFrame:
    """Aggregate all batches into ``shape[0]`` float32 arrays using ``accumulate(batch, arrays)``.

    Each task computes partial sums, which are then merged by block across the cluster. In the
    result, ``sums`` holds the bytes of one ``block`` of every array. Blocks that are all zeros in
    every task are omitted.
    """
    block_size = math.gcd(_BLOCK_SIZE, math.prod(shape[1:]))

    def serialize_blocks(
        block_ids: Sequence[int], blocks: np.ndarray | dict
    ) -> Iterator[BatchColumns]:
        for start in range(0, len(block_ids), _BLOCKS_PER_BATCH):
            batch_block_ids = block_ids[start : start + _BLOCKS_PER_BATCH]
            yield batch_block_ids, [
                blocks[block_id].astype(np.float32).tobytes()
                for block_id in batch_block_ids
            ]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[BatchColumns]:
        totals = np.zeros(shape, np.float32)
        for batch in batches:
            accumulate(batch, totals)
        blocks = totals.reshape(shape[0], -1, block_size).swapaxes(0, 1)
        yield from serialize_blocks(np.flatnonzero(blocks.any(axis=(1, 2))), blocks)

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        blocks = defaultdict(lambda: np.zeros(shape[0] * block_size))
        for batch in batches:
            for block_id, values in zip(batch["block"].to_pylist(), batch["sums"]):
                blocks[block_id] += np.frombuffer(values.as_buffer(), np.float32)
        yield from serialize_blocks(list(blocks), blocks)

    schema = "block int, sums binary"
    return map_batches(
        map_batches(df, compute_partial_sums, schema).repartition("block"),
        merge_partial_sums,
        schema,
    )


def add_batch_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
    keep: Sequence[str] | None = None,
    inputs: Sequence[Column | str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to batches of ``inputs``.

    ``inputs`` defaults to the ``text`` column. Existing columns listed in ``keep`` (all by default)
    are passed through, unless a new column has the same name.
    """
    inputs = inputs or [text_or_empty()]
    input_names = df.select(*inputs).columns
    added_schema = StructType.fromDDL(schema)
    # Use positional aliases to avoid name collisions between existing columns and the inputs.
    aliases = [f"_{i}" for i in range(len(df.columns))]
    passthrough_cols = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if (keep is None or name in keep) and name.lower() not in added_schema.names
    }
    input_df = (
        df.select("*", *inputs)
        .toDF(*aliases, *input_names)
        .select(*passthrough_cols, *input_names)
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            yield [*(batch[alias] for alias in passthrough_cols), *compute(batch)]

    output_schema = StructType(
        [*input_df.schema.fields[: len(passthrough_cols)], *added_schema.fields]
    )
    return map_batches(input_df, append_columns, output_schema, slice_bytes).toDF(
        *passthrough_cols.values(), *added_schema.names
    )
