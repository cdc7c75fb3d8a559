"""Build, parse, read and write WARC 1.1 records (ISO 28500), stored in a binary ``record`` column."""

import gzip
import io
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    least,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
    when,
)

from orderflow.llm.documents import let
from orderflow.operators.lookup import lookup_join
from orderflow.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"
BLANK_LINE = "\r\n\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Standard profile URI for a revisit record whose payload duplicates that of another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base-32 alphabets used by ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORDS_PER_BATCH = 256


def build_warc_records(
    pages: DataFrame, crawled_at: str = UNKNOWN_DATE, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one WARC ``record`` per row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes a
    response, and the rest become revisits that reference it and omit the payload. Rows that tie for the largest ID
    are all responses, and a null ID sorts lowest. Null HTML is treated as empty and a null URL as ``about:blank``.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    crawl = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    crawl = crawl.withColumn("address", sha2("payload", 256))
    duplicates = materialize(
        crawl.filter(length("payload") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    is_revisit = col("response_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("response_id")
    )
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": crawled_at,
        "WARC-Target-URI": _sanitize_url(coalesce("url", lit("about:blank"))),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(col("payload"))),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id("response_id")),
        "WARC-Refers-To-Page-ID": when(is_revisit, col("response_id")),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": length(http_header) + length(body),
    }
    record = concat(
        concat(_build_header("WARC/1.1", fields), http_header).cast("binary"),
        body,
        lit(BLANK_LINE.encode()),
    )
    return lookup_join(
        crawl, duplicates, ["address"], "left", key_counts=duplicates
    ).select(record.alias("record"))


def split_records(records: DataFrame) -> DataFrame:
    """Split each ``record`` into ``header``, ``payload`` and ``trailer``, which concatenate to the original bytes.

    The header includes the HTTP header, if present. Input that is not a valid WARC record is still split,
    and a null record yields a null header.
    """
    # Casting to string preserves the raw bytes, and ``substring_index`` searches bytewise.
    text = col("record").cast("string")
    record_size = length("record")
    warc_header, combined_header = (
        substring_index(text, BLANK_LINE, count) for count in (1, 2)
    )
    has_http = extract_header_field(warc_header, "Content-Type").startswith(
        "application/http"
    )
    header_size = least(
        octet_length(when(has_http, combined_header).otherwise(warc_header))
        + len(BLANK_LINE),
        record_size,
    )
    has_trailer = (record_size - col("header_size") >= len(BLANK_LINE)) & text.endswith(
        BLANK_LINE
    )
    trailer = when(has_trailer, BLANK_LINE).otherwise("").cast("binary")
    payload = substring(
        "record",
        col("header_size") + 1,
        record_size - col("header_size") - length(trailer),
    )
    return records.select("record", header_size.alias("header_size")).select(
        substring("record", 1, col("header_size")).alias("header"),
        coalesce(payload, lit(b"")).alias("payload"),
        trailer.alias("trailer"),
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url`` per record.

    Size and digest are computed from the payload, except for revisits, where they are read from the header.
    """
    header = col("header").cast("string")
    parts = split_records(records).select(
        substring_index(header, BLANK_LINE, 1).alias("warc"),
        substring_index(header, BLANK_LINE, -2).alias("http"),
        "payload",
    )
    warc_header, http_header, payload = map(col, parts.columns)
    is_revisit = extract_header_field(warc_header, "WARC-Type") == REVISIT
    declared_size = extract_header_field(http_header, "Content-Length").try_cast("long")
    declared_digest = substring_index(
        extract_header_field(warc_header, "WARC-Payload-Digest"), ":", -1
    )
    return parts.select(
        extract_header_field(warc_header, "WARC-Page-ID")
        .try_cast("long")
        .alias("page_id"),
        when(is_revisit, declared_size)
        .otherwise(length(payload))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(base32_sha1(payload))
        .alias("payload_digest"),
        extract_header_field(warc_header, "WARC-Type").alias("record_type"),
        extract_header_field(warc_header, "WARC-Refers-To-Page-ID")
        .try_cast("long")
        .alias("refers_to"),
        extract_header_field(warc_header, "WARC-Target-URI").alias("url"),
    )


def extract_header_field(header: Column, name: str) -> Column:
    """Return the value of the first header field called ``name``, or an empty string if there is none."""
    return regexp_extract(header, rf"\r\n(?i){name}:[ \t]*([^\r\n]*)", 1)


def base32_sha1(payload: Column) -> Column:
    def hex_to_base32(hex_digest: Column) -> Column:
        # Each group of 10 hex digits (40 bits) maps to 8 base-32 digits.
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)

    return let(sha1(payload), hex_to_base32)


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write well-formed records as gzipped WARC files to a new directory at ``path``. Null records are skipped."""
    without_trailer = substring("record", 1, length("record") - len(BLANK_LINE)).cast(
        "string"
    )
    writer = (
        records.filter("record IS NOT NULL")
        .select(without_trailer)
        .write.option("maxRecordsPerFile", records_per_file)
    )
    writer.text(path, compression="gzip", lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a ``record`` column. A task holds one file in memory, still compressed."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (file.as_py() for batch in batches for file in batch["content"]):
            records = _iter_records(
                gzip.open(io.BytesIO(content))
                if content[:2] == b"\x1f\x8b"
                else io.BytesIO(content)
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch({"record": pa.array(chunk, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse_files, "record binary")
    )


def _iter_records(file: BinaryIO) -> Iterator[bytes]:
    while version := file.readline():
        header_lines, content_length = [version], None
        while header_lines[-1].strip():
            header_lines.append(file.readline())
            name, _, value = header_lines[-1].partition(b":")
            content_length = (
                int(value) if name.lower() == b"content-length" else content_length
            )
        if not version.startswith(b"WARC/") or content_length is None:
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        block = file.read(content_length + len(BLANK_LINE))
        if len(block) < content_length + len(BLANK_LINE):
            raise ValueError("the file ends inside a WARC record")
        yield b"".join([*header_lines, block])


def _build_header(start_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header from the start line and the non-null fields, terminated by a blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(start_line), *lines), lit(BLANK_LINE))


def _build_record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's ID and reruns are deterministic."""
    hex_digest = md5(concat_ws(":", col(page_id_col).cast("string"), "address"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sanitize_url(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url
