"""Build, parse, read and write WARC records (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    length,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    unhex,
    when,
)

from flightlens.llm.batches import BatchColumns, map_batches
from flightlens.operators.joins import join_lookup, checkpoint_with_size

RECORD_TERMINATOR = "\r\n\r\n"
PAGE_ID_HEADER = "Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-ID"

# Profile URI that the WARC standard defines for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 1 << 23


@dataclass(frozen=True)
class WarcRecords:
    """WARC records split into headers and content-addressed payloads.

    ``headers`` has one row per record: ``header`` (the exact bytes before the payload), ``address``
    (the payload digest) and ``inline`` (false if the record only references its payload).
    ``payloads`` has ``address`` and ``payload``, and may contain duplicates.
    """

    headers: DataFrame
    payloads: DataFrame


def payload_digest(payload: Column) -> Column:
    """Return the SHA-256 digest used as a payload's content address."""
    return unhex(sha2(payload, 256))


def _extract_header_block(content: Column) -> Column:
    """Return the bytes up to and including the first blank line, or all bytes if there is none."""
    header = substring_index(content.cast("string"), RECORD_TERMINATOR, 1)
    return substring(content, 1, octet_length(header) + len(RECORD_TERMINATOR))


def get_header_field(record: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = decode(_extract_header_block(record), "ISO-8859-1")
    value = regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1)
    return nullif(encode(value, "ISO-8859-1").cast("string"), lit(""))


def _record_id(page: Column) -> Column:
    digest = md5(to_json(page))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block from ``first_line``, the non-null ``fields`` and a blank line."""
    lines = [concat(lit(f"{k}: "), lit(v).cast("string")) for k, v in fields.items()]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(RECORD_TERMINATOR))


def records_from_pages(
    pages: DataFrame, date: str, min_revisit_bytes: int = 1000
) -> WarcRecords:
    """Build a record per row of ``page_id``, ``url`` and ``html``, with ISO fetch date ``date``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a ``response`` and
    the others become ``revisit`` records. Smaller payloads are always responses. Duplicate rows
    produce duplicate records. A null id ranks lowest and is omitted from the header. A null URL
    becomes ``about:blank``, and line breaks in a URL are percent-encoded. Other columns are
    ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    uri = coalesce("url", lit("about:blank"))
    uri = replace(replace(uri, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        uri.alias("uri"),
        payload_digest(payload).alias("address"),
        length(payload).alias("size"),
        payload.alias("payload"),
    )
    duplicates = (
        hashed_pages.filter(col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined = join_lookup(
        hashed_pages.drop("payload"),
        checkpoint_with_size(duplicates),
        ["address"],
        "left",
        ["page_id"],
    )

    page_id = col("page_id")
    response_id = col("response_id")
    is_revisit = response_id.isNotNull() & ~page_id.eqNullSafe(response_id)
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    warc_header = _build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(struct(page_id.alias("id"), "address")),
            "WARC-Date": date,
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha256:"), lower(F.hex("address"))),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(
                is_revisit, _record_id(struct(response_id.alias("id"), "address"))
            ),
            PAGE_ID_HEADER: page_id,
            REFERS_TO_PAGE_ID_HEADER: when(is_revisit, response_id),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": length(http_header)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    header = concat(warc_header, http_header).cast("binary").alias("header")
    return WarcRecords(
        joined.select(header, "address", (~is_revisit).alias("inline")),
        hashed_pages.select("address", "payload"),
    )


def split_records(records: DataFrame) -> WarcRecords:
    """Split the raw WARC records in ``record`` into headers and payloads, dropping nulls.

    HTTP headers are stored with the WARC header, since they vary between fetches.
    """
    record = col("record")
    block = substring(record, col("start") + 1, col("end") - col("start"))
    is_http = lower(get_header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    parts = (
        records.filter(record.isNotNull())
        .select(
            record,
            length(_extract_header_block(record)).alias("start"),
            (length(record) - len(RECORD_TERMINATOR)).alias("end"),
        )
        .withColumn(
            "start",
            col("start")
            + when(is_http, length(_extract_header_block(block))).otherwise(0),
        )
        .select(
            substring(record, 1, col("start")).alias("header"), block.alias("payload")
        )
        .withColumn("address", payload_digest(col("payload")))
    )
    return WarcRecords(
        parts.select("header", "address", lit(True).alias("inline")),
        parts.select("address", "payload"),
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new directory, as one gzipped WARC file per partition."""
    record = col("record")
    unterminated = substring(record, 1, length(record) - len(RECORD_TERMINATOR)).cast(
        "string"
    )
    lines = records.filter(record.isNotNull()).select(unterminated)
    lines.write.text(path, compression="gzip", lineSep=RECORD_TERMINATOR)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    while header := stream.readline():
        while not header.endswith(RECORD_TERMINATOR.encode()) and (
            line := stream.readline()
        ):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or length_match is None:
            raise ValueError(f"{path} has a damaged WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        terminator = stream.read(len(RECORD_TERMINATOR))
        if terminator != RECORD_TERMINATOR.encode():
            raise ValueError(
                f"{path} has a WARC record that is cut off: {header[:80]!r}"
            )
        yield header + block + terminator


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into a ``record`` column.

    A corrupt file raises an error. Each file is loaded into task memory as stored on disk, and
    Spark limits its size to 2 GB.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        buffer, buffer_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            stream = io.BytesIO(file["content"])
            if file["content"].startswith(_GZIP_MAGIC):
                stream = gzip.open(stream)
            for record in _parse_records(stream, file["path"]):
                buffer.append(record)
                if (buffer_bytes := buffer_bytes + len(record)) >= _BATCH_BYTES:
                    yield [buffer]
                    buffer, buffer_bytes = [], 0
        yield [buffer]

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, parse_files, "record binary")
