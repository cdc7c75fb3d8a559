import base64
import gzip
import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from orderflow.llm import archive
from orderflow.llm.archive import read_archive, write_archive
from orderflow.llm.plans import archive_roundtrip
from orderflow.llm.warc import (
    describe_records,
    read_warc_files,
    build_warc_records,
    write_warc_files,
)
from orderflow.operators import lookup
from tests.llm.corpus import sorted_rows, generate_text, table, with_clashing_columns

# Synthetic pages, including a URL that attempts header injection and HTML that looks like a WARC record.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "http://example.com/empty", ""),
    (3, "http://example.com/a b\r\nWARC-Type: revisit\r\n\r\n", "<p>héllo</p>"),
    (3, "http://example.com/a b\r\nWARC-Type: revisit\r\n\r\n", "<p>héllo</p>"),
    (None, "http://example.com/ü", "<p>héllo</p>"),
    (-4, "http://example.com/inner", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"),
    (5, "http://example.com/long", generate_text(5, 200_000)),
    *(
        (page_id, "http://example.com/gone", "<h1>Not found</h1>")
        for page_id in range(10, 60)
    ),
]


@pytest.fixture(scope="module")
def pages(spark):
    return with_clashing_columns(
        table(
            spark,
            EDGE_CASE_PAGES,
            page_id=pa.int64(),
            url=pa.string(),
            html=pa.string(),
        )
    )


def brute_force(rows: list[tuple], min_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = []
    for page_id, payload in payloads:
        max_page_id = max(
            other_id
            for other_id, other in payloads
            if other == payload and other_id is not None
        )
        type_and_ref = (
            ("revisit", max_page_id)
            if page_id != max_page_id and len(payload) >= min_bytes
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return sorted_rows(expected)


@pytest.mark.parametrize("min_bytes", [0, 14])
def test_duplicate_payloads_become_revisits_of_max_page_id(pages, min_bytes):
    metadata_df = describe_records(
        build_warc_records(pages, min_revisit_bytes=min_bytes)
    )
    assert sorted_rows(metadata_df.drop("url")) == brute_force(
        EDGE_CASE_PAGES, min_bytes
    )


def test_records_have_valid_content_length_and_revisit_references(pages):
    parsed_headers = []
    for (record,) in build_warc_records(pages).collect():
        raw_header, _, block = bytes(record).partition(b"\r\n\r\n")
        parsed_headers.append(
            dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
        )
        assert (
            raw_header.startswith(b"WARC/1.1\r\n")
            and block[int(parsed_headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
        )
    response_ids = {
        header["WARC-Record-ID"]
        for header in parsed_headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in parsed_headers
        if header["WARC-Type"] == "revisit"
    } < response_ids


def test_archive_roundtrip_is_lossless_and_deduplicates_payloads(
    spark, pages, folder, monkeypatch, as_if_large
):
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5)
    # Synthetic malformed input: null or empty records, invalid UTF-8 and a truncated record.
    malformed_rows = [
        (None,),
        (b"",),
        (b"\xff\r\n\r\n\xfe\r\n\r\n",),
        (b"\r\n\r\n\r\n",),
        (b"WARC/1.0\r\n\r\n\x80\x00",),
    ]
    records_df = build_warc_records(pages, min_revisit_bytes=10**9).union(
        table(spark, malformed_rows, record=pa.binary())
    )
    write_archive(records_df, folder.uri)
    assert sorted_rows(read_archive(spark, folder.uri)) == sorted_rows(records_df)
    stored_payloads = [
        row.payload for row in spark.read.parquet((folder / "payloads").uri).collect()
    ]
    assert (
        len(stored_payloads) == len(set(stored_payloads))
        and b"<h1>Not found</h1>" in stored_payloads
    )


def test_read_fails_on_corrupt_payload(spark, pages, tmp_path):
    write_archive(
        build_warc_records(pages.filter("page_id = 3")), str(tmp_path / "good")
    )
    for name in ("headers", "payloads"):
        df = spark.read.parquet(str(tmp_path / "good" / name))
        df.withColumn("payload", lit(b"made-up damage")).write.parquet(
            str(tmp_path / "bad" / name)
        )
    (tmp_path / "bad" / "_VERIFIED").touch()
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, str(tmp_path / "bad")).collect()


def test_digest_collision_fails_write_and_leaves_archive_unreadable(
    spark, pages, folder, monkeypatch
):
    monkeypatch.setattr(archive, "_address_of", lambda payload: lit(b"always the same"))
    with pytest.raises(ValueError, match="same digest"):
        write_archive(build_warc_records(pages), folder.uri)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, folder.uri)


def test_warc_file_roundtrip_preserves_records(spark, pages, tmp_path):
    binary_record = b"WARC/1.1\r\nWARC-Type: resource\r\ncontent-length: 3\r\n\r\n\xff\x00\n\r\n\r\n"
    records_df = build_warc_records(pages).union(
        table(spark, [(binary_record,)], record=pa.binary())
    )
    write_warc_files(records_df, str(tmp_path / "files"), records_per_file=7)
    assert sorted_rows(read_warc_files(spark, str(tmp_path / "files"))) == sorted_rows(
        records_df
    )
    assert any(
        gzip.decompress(file.read_bytes()) == binary_record
        for file in tmp_path.glob("files/*.gz")
    )


def test_empty_input_produces_empty_archive(spark, pages, folder):
    write_archive(build_warc_records(pages.limit(0)), folder.uri)
    assert describe_records(read_archive(spark, folder.uri)).collect() == []


def test_plan_matches_brute_force(spark, sample):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/pages.parquet").to_pylist()
    ]
    assert sorted_rows(archive_roundtrip(spark, sample).drop("url")) == brute_force(
        rows
    )
