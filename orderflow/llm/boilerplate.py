"""Remove boilerplate: lines that appear on many different sites.

Detection uses the distinct site count rather than frequency, so a line repeated on only one site is kept.
Lines are split on ``\\n``, trimmed of surrounding whitespace and compared by a 64-bit hash.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderflow.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings,
    checksum,
    let,
    sortable_id,
    text_or_empty,
    with_struct_fields,
)
from orderflow.operators.lookup import lookup_join
from orderflow.sources.scratch import materialize, release

MIN_SITES = 10
HLL_PRECISION = 12
# Estimates within this fraction of the threshold are recounted exactly. About 15x the sketch's standard error.
SKETCH_ERROR_MARGIN = 0.25
_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def remove_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``; add ``n_lines`` and ``n_removed_lines``.

    With ``keep_first``, each such line is kept in the lowest ``doc_id`` containing it, so that syndicated
    articles are not lost entirely. Blank lines are always kept. Rows with a null ``site_column`` count as one
    site. Null text stays null and has zero lines; text with all its lines removed becomes empty.
    """
    lines = materialize(explode_lines(docs, site_column))
    boilerplate = find_boilerplate_lines(lines, build_site_sketches(lines), min_sites)
    lines_to_remove = lookup_join(
        lines, boilerplate, ["line_hash"], key_counts=boilerplate
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter("doc_id > first_doc_id")
    findings = materialize(
        lines_to_remove.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_set("line_number").alias("line_numbers")
        )
    )
    release(lines, boilerplate)
    joined, finding_column = join_findings(docs, findings)
    return with_struct_fields(
        joined, _remove_lines(col(finding_column)["line_numbers"])
    ).drop(finding_column)


def explode_lines(docs: DataFrame, site_column: str = "source") -> DataFrame:
    """Return one row per non-blank line with its document key, ``line_number``, ``line_hash`` and ``site_hash``."""
    keyed_docs = docs.select(
        sortable_id(), checksum(), xxhash64(site_column), text_or_empty()
    ).toDF(*DOC_KEY_COLUMNS, "site_hash", "text")
    lines = keyed_docs.select(
        *DOC_KEY_COLUMNS,
        "site_hash",
        posexplode(split("text", "\n")).alias("line_number", "line")
    )
    trimmed_line = btrim("line", lit(_WHITESPACE_CHARS))
    return (
        lines.filter(trimmed_line != "")
        .withColumn("line_hash", xxhash64(trimmed_line))
        .drop("line")
    )


def build_site_sketches(lines: DataFrame, precision: int = HLL_PRECISION) -> DataFrame:
    """Aggregate a HyperLogLog ``sketch`` of sites, a ``count`` and the ``first_doc_id`` per ``line_hash``.

    Partial aggregation means each task shuffles one sketch per distinct line, however often the line occurs.
    """
    return lines.groupBy("line_hash").agg(
        hll_sketch_agg("site_hash", precision).alias("sketch"),
        count("*").alias("count"),
        F.min("doc_id").alias("first_doc_id"),
    )


def merge_sketches(*crawl_sketches: DataFrame) -> DataFrame:
    """Merge the stored ``build_site_sketches`` results of several crawls without rescanning their text."""
    return (
        reduce(DataFrame.unionByName, crawl_sketches)
        .groupBy("line_hash")
        .agg(
            hll_union_agg("sketch").alias("sketch"),
            F.sum("count").alias("count"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
    )


def find_boilerplate_lines(
    lines: DataFrame,
    sketches: DataFrame,
    min_sites: int,
    margin: float = SKETCH_ERROR_MARGIN,
) -> DataFrame:
    """Return lines on at least ``min_sites`` sites. ``sites`` is exact near the threshold and estimated above it."""
    estimated = sketches.withColumn("sites", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )
    candidates = materialize(
        estimated.filter(col("sites") >= int(min_sites * (1 - margin)))
    )
    is_borderline = col("sites") <= min_sites * (1 + margin)
    borderline = candidates.filter(is_borderline).drop("sites")
    exact_counts = (
        lookup_join(
            lines.select("line_hash", "site_hash"),
            borderline,
            ["line_hash"],
            key_counts=borderline,
        )
        .groupBy(*borderline.columns)
        .agg(count_distinct("site_hash").alias("sites"))
    )
    boilerplate = materialize(
        candidates.filter(~is_borderline).unionByName(
            exact_counts.filter(col("sites") >= min_sites)
        )
    )
    release(candidates)
    return boilerplate


def _remove_lines(line_numbers: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        cleaned = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
        return struct(
            when(line_numbers.isNull(), col("text")).otherwise(cleaned).alias("text"),
            when(text_or_empty() == "", 0)
            .otherwise(size(lines))
            .cast("long")
            .alias("n_lines"),
            coalesce(array_size(line_numbers), lit(0))
            .cast("long")
            .alias("n_removed_lines"),
        )

    return let(split(text_or_empty(), "\n"), build_result)
