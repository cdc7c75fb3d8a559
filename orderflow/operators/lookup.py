"""Lookup joins for data with skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which rules
out the common case of joining rows back to their own aggregate. This module handles hot keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from orderflow.session import estimate_size_bytes
from orderflow.sources.scratch import is_materialized, materialize

# With this many keys salted, no remaining key accounts for more than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 1000
# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 16


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run ``rows.join(table, key, how)`` as a broadcast join if ``table`` fits, otherwise as a salted join.

    ``how`` must be inner or a left join type. ``key_counts`` gives the approximate ``count`` of ``rows`` per
    key. If omitted, the key columns of ``rows`` are scanned a second time, which is not possible for a stream.
    """
    if not _fits_broadcast(table) and not is_materialized(table):
        table = materialize(table)
    if _fits_broadcast(table):
        return rows.join(broadcast(table), list(key), how)
    return salted_join(
        rows,
        table,
        key,
        how,
        rows.groupBy(*key).count() if key_counts is None else key_counts,
    )


def join_many_to_many(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join two materialized tables with many rows per key, salting each key by its output row count."""
    left_counts, right_counts = (df.groupBy(*key).count() for df in (rows, table))
    input_counts = left_counts.join(
        right_counts.withColumnRenamed("count", "partners"), list(key)
    )
    output_counts = input_counts.withColumn(
        "count", col("count").cast("double") * col("partners")
    )
    return salted_join(
        rows, table, key, "inner", output_counts, by=xxhash64(*rows.columns)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    key_counts: DataFrame,
    by: Column | None = None,
) -> DataFrame:
    """Run a shuffle join that spreads each hot key across tasks and replicates its matching ``table`` rows.

    Each side is scanned once. The salt comes from the integer expression ``by`` (default: the partition id).
    Only the hashes of at most ``MAX_HOT_KEYS`` keys are broadcast. Inaccurate counts affect load balancing
    but not correctness.
    """
    spark, key = rows.sparkSession, list(key)
    # Cast to string so that equal int and long keys produce the same hash.
    key_hash = xxhash64(*(col(name).cast("string") for name in key))
    partition_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_count = least(
        ceil(col("count") / ROWS_PER_SALT), lit(_SALTS_PER_TASK * partition_count)
    )
    hot_key_counts = (
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_arrow = hot_key_counts.select(
        key_hash.alias("_key_hash"), salt_count.alias("_salts")
    ).toArrow()
    if not hot_keys_arrow.num_rows:
        return rows.join(table, key, how)

    hot_keys = broadcast(spark.createDataFrame(hot_keys_arrow))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return flagged.withColumn("_salt", salt).drop("_key_hash", "_salts")

    salts_per_key = coalesce("_salts", lit(1))
    salted_rows = with_salt(
        rows, pmod(spark_partition_id() if by is None else by, salts_per_key)
    )
    replicated_table = with_salt(table, explode(sequence(lit(0), salts_per_key - 1)))
    return salted_rows.join(replicated_table, [*key, "_salt"], how).drop("_salt")


def _fits_broadcast(table: DataFrame) -> bool:
    threshold_bytes = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold_bytes
