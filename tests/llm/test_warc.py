import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from flightlens.llm import queries, warc
from flightlens.llm.archive import read_archive, write_archive
from tests.llm.corpora import run_sql, table, add_conflicting_columns
from tests.support import data_dir, collect_sorted_tuples

LARGE, SMALL = "é" * 500, "s" * 999
PAGES = [
    (1, "http://a.example/", LARGE),
    (7, None, LARGE),
    (3, "http://b.example/é\r\nWARC-Type: forged", LARGE),
    (3, "http://b.example/é\r\nWARC-Type: forged", LARGE),
    (None, "http://c.example/", LARGE),
    (4, "http://d.example/", SMALL),
    (5, "http://e.example/", SMALL),
    (6, "", None),
    (8, "http://f.example/", "\r\n\r\nWARC/1.1\r\n\r\n" * 100_000),
]


def record(warc_type: bytes, content_type: bytes, block: bytes) -> bytes:
    fields = b"warc-type: %s\r\nX-Note:  caf\xe9 \r\nContent-Type: %s" % (
        warc_type,
        content_type,
    )
    return b"WARC/1.0\r\n%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\n\xff"
EXTERNAL_WARC_RECORDS = [
    record(b"warcinfo", b"application/warc-fields", b"software: none\r\n"),
    record(
        b"response",
        b"application/http",
        b"HTTP/1.1 200 OK\r\nAge: 1\xf0\r\n\r\n" + BINARY_PAYLOAD,
    ),
    record(
        b"response",
        b"application/http",
        b"HTTP/1.1 200 OK\r\nAge: 2\r\n\r\n" + BINARY_PAYLOAD,
    ),
    record(b"resource", b"image/png", BINARY_PAYLOAD),
    record(b"request", b"application/http", b"GET / HTTP/1.1"),
    record(b"metadata", b"text/plain", b""),
]


@pytest.mark.usefixtures("at_both_sizes")
def test_edge_case_pages_round_trip_through_archive(spark, tmp_path):
    pages = table(spark, PAGES, queries.SCHEMAS["pages"])
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    result = collect_sorted_tuples(queries.archived_pages(spark, str(tmp_path)))
    assert result == run_sql(queries.ARCHIVED_PAGES_SQL, pages=pages)
    assert result[1] == (
        1,
        1000,
        hashlib.sha1(LARGE.encode()).hexdigest(),
        "revisit",
        7,
    )
    assert [row[0] for row in result if row[3] == "response"] == [4, 5, 6, 7, 8]


def test_stored_pages_match_reference_sql(spark):
    result = queries.archived_pages(spark, data_dir("sf0.01"))
    assert collect_sorted_tuples(result) == run_sql(queries.ARCHIVED_PAGES_SQL)


def test_writes_valid_warc_files_and_deduplicates_payloads(spark, tmp_path):
    pages = add_conflicting_columns(table(spark, PAGES, queries.SCHEMAS["pages"]))
    write_archive(
        warc.records_from_pages(pages, "2024-01-01T00:00:00Z"), f"{tmp_path}/archive"
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4
    restored = read_archive(spark, f"{tmp_path}/archive").select("record")
    warc.write_warc_files(restored, f"{tmp_path}/files")
    reloaded = warc.read_warc_files(spark, f"{tmp_path}/files")
    assert collect_sorted_tuples(reloaded) == collect_sorted_tuples(restored)
    header_names = (
        warc.PAGE_ID_HEADER,
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Target-URI",
    )
    rows = reloaded.select(
        *(warc.get_header_field(col("record"), name) for name in header_names)
    ).collect()
    headers_by_page_id = {row[0]: row[1:] for row in rows}
    assert headers_by_page_id["3"][1:] == (
        headers_by_page_id["7"][0],
        "http://b.example/é%0D%0AWARC-Type: forged",
    )
    assert headers_by_page_id["7"][1:] == (None, "about:blank")


def test_external_files_are_restored_byte_for_byte(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    records = warc.read_warc_files(spark, f"{tmp_path}/in")
    write_archive(warc.split_records(records), f"{tmp_path}/a")
    restored = read_archive(spark, f"{tmp_path}/a").collect()
    assert sorted(row.record for row in restored) == sorted(EXTERNAL_WARC_RECORDS * 2)
    payloads = spark.read.parquet(f"{tmp_path}/a/payloads").collect()
    assert sorted(row.payload for row in payloads) == [
        b"",
        BINARY_PAYLOAD,
        b"software: none\r\n",
    ]


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(EXTERNAL_WARC_RECORDS[1][:-20])
    with pytest.raises(PySparkException, match="cut off"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_corrupt_payload_raises(spark, tmp_path):
    address = [hashlib.sha256(b"original").digest()]
    tables = {
        "headers": {
            "header": [b"WARC/1.1\r\n\r\n"],
            "address": address,
            "inline": [True],
        },
        "payloads": {"address": address, "payload": [b"deliberately altered"]},
    }
    for name, columns in tables.items():
        pq.write_to_dataset(pa.table(columns), tmp_path / name)
    with pytest.raises(PySparkException, match="missing or damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_address_collision_raises_and_leaves_no_archive(spark, tmp_path):
    rows = [(b"h", b"same", True, b"one"), (b"h", b"same", True, b"two")]
    colliding_df = table(
        spark, rows, "header binary, address binary, inline boolean, payload binary"
    )
    records = warc.WarcRecords(
        colliding_df.drop("payload"), colliding_df.select("address", "payload")
    )
    with pytest.raises(ValueError, match="different payloads"):
        write_archive(records, f"{tmp_path}/archive")
    assert not (tmp_path / "archive").exists()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    table(spark, [], queries.SCHEMAS["pages"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
