"""A content-addressed archive of WARC records, from which every record can be rebuilt byte for byte.

``payloads``  deduplicated payloads, keyed by their SHA-256 digest in ``address``
``headers``   per record, the exact bytes before and after its payload, and that payload's ``address``

Both are Parquet tables in one folder. Headers can be queried without scanning payloads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, sha2, unhex

from orderflow.llm.warc import split_records
from orderflow.operators.lookup import salted_join
from orderflow.sources.folder import Folder

_TABLE_SCHEMAS = {
    "payloads": "address binary, payload binary",
    "headers": "address binary, header binary, trailer binary",
}
_VERIFIED_MARKER = "_VERIFIED"


def write_archive(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new archive at ``path``, including duplicate, malformed and null records.

    Payloads are deduplicated by exact byte equality, with map-side aggregation before the shuffle. The
    archive becomes readable only after it passes a hash collision check.
    """
    folder = Folder(records.sparkSession, path)
    parts = split_records(records).withColumn("address", _address_of(col("payload")))
    parts.select("address", "payload").distinct().write.parquet(
        (folder / "payloads").uri, compression="zstd"
    )
    parts.select("address", "header", "trailer").write.parquet(
        (folder / "headers").uri, compression="zstd"
    )
    if (
        not _table(folder, "payloads")
        .groupBy("address")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise ValueError(f"different payloads in {path} have the same digest")
    (folder / _VERIFIED_MARKER).touch()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct every original ``record``. Reading fails if a payload is missing or does not match its digest."""
    folder = Folder(spark, path)
    if not (folder / _VERIFIED_MARKER).exists():
        raise FileNotFoundError(f"{path} is not a complete archive")
    headers = _table(folder, "headers")
    payloads = _table(folder, "payloads")
    valid_payloads = payloads.filter(_address_of(col("payload")) == col("address"))
    joined = salted_join(
        headers,
        valid_payloads.hint("merge"),
        ["address"],
        "left",
        headers.groupBy("address").count(),
    )
    payload_error = raise_error(
        concat(lit("missing or damaged payload "), F.hex("address"))
    )
    return joined.select(
        concat("header", coalesce("payload", payload_error), "trailer").alias("record")
    )


def _table(folder: Folder, name: str) -> DataFrame:
    return folder.spark.read.schema(_TABLE_SCHEMAS[name]).parquet((folder / name).uri)


def _address_of(payload: Column) -> Column:
    return unhex(sha2(payload, 256))
