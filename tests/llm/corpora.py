"""Small synthetic corpora and related test helpers."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.llm.queries import SCHEMAS
from tests.support import data_dir

DOC_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key id row hash count size label content words line number place features digest labels "
    "samples seed score host verdict payload address kept script removed_lines _0 odd.name"
).split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOC_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the given rows and DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or need quoting."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_random_text(
    seed: int, num_words: int, alphabet: str = ascii_lowercase
) -> str:
    """Generate random words. Different seeds are unlikely to produce the same text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\r\n "),
    (904, "x"),
    (905, "Ünïcödé ▁ 漢字 🙂 ǅ İ \x00 non\u00a0breaking <s> <|endoftext|>"),
    (906, generate_random_text(906, 60)),
    (906, generate_random_text(906, 60)),
    (907, generate_random_text(1907, 60)),
    (907, generate_random_text(2907, 60)),
    (None, generate_random_text(908, 60)),
    (None, None),
    (909, generate_random_text(909, 100_000)),
    (910, "z" * 20_000),
]


def stored(name: str, scale: str = "sf0.01") -> list[dict]:
    """Read all rows of a stored Parquet table as dicts."""
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def run_sql(sql: str, scale: str = "sf0.01", **tables: DataFrame) -> list[tuple]:
    """Run DuckDB SQL on the stored corpus tables, or their overrides, and return sorted rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir(scale)}/{name}.parquet"
        connection.register(
            name, tables[name].toArrow() if name in tables else pq.read_table(path)
        )
    return connection.sql(f"FROM ({sql}) ORDER BY ALL NULLS FIRST").fetchall()
