"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and a grid index over their bit counts.

Each fingerprint is split into 32 two-bit segments, whose set-bit counts are its grid coordinates.
Flipping a bit changes one coordinate by one, so Manhattan distance is a lower bound on Hamming distance, and
a range join on the grid has no false negatives. Short segments keep the grid sparse: two unrelated
fingerprints collide with a probability of about 1 in 10^10, compared with 1 in 10^4 for one-byte segments.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from orderflow.llm.blocks import map_text_blocks
from orderflow.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings,
    checksum,
    sortable_id,
)
from orderflow.operators.graph import connected_components
from orderflow.operators.lookup import lookup_join
from orderflow.sources.scratch import materialize, release

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_LOW_BIT_OF_EACH_SEGMENT = 0x5555555555555555
_SHINGLES_PER_STEP = 2**16 - 1


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``checksum``, ``fingerprint``, ``component_id``, ``component_size`` and ``representative``.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. The smallest ``doc_id``
    in a component is its ID and its representative. Null texts and texts with no words have fingerprint zero
    and are clustered like any other. Fingerprints are deduplicated before the pair search, so exact duplicates
    do not add to its cost.
    """
    fingerprint = compute_text_fingerprint(shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(docs.select("doc_id", checksum(), fingerprint))
    sort_key = struct(sortable_id().alias("place"), *DOC_KEY_COLUMNS)
    by_fingerprint = doc_fingerprints.groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(F.min(sort_key).alias("first"), F.count("*").alias("count"))
    )
    node_components = connected_components(
        find_near_duplicate_pairs(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    # Most documents have no duplicates and can be left out of the lookup table that is joined back.
    clustered = nodes.join(node_components, "fingerprint", "left").filter(
        "count > 1 OR component IS NOT NULL"
    )
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "fingerprint"))
    )
    components = clustered.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("count").alias("size")
    )
    labels = materialize(
        lookup_join(clustered.drop("first"), components, ["component"])
    )
    release(nodes, clustered)
    representative_key = coalesce("first", sort_key)
    return lookup_join(
        doc_fingerprints, labels, ["fingerprint"], "left", key_counts=labels
    ).select(
        *doc_fingerprints.columns,
        representative_key["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        (representative_key == sort_key).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest ``doc_id``, even if that row is duplicated."""
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    duplicate_counts = materialize(
        clusters.filter("component_size > 1")
        .groupBy(*DOC_KEY_COLUMNS, "representative")
        .count()
    )
    annotated, finding_col = join_findings(docs, duplicate_counts)
    deduped = annotated.filter(coalesce(col(finding_col)["representative"], lit(True)))
    if not duplicate_counts.filter("representative AND count > 1").isEmpty():
        is_repeated = (col(finding_col)["count"] > 1).eqNullSafe(True)
        deduped = deduped.filter(~is_repeated).union(
            deduped.filter(is_repeated).dropDuplicates([finding_col])
        )
    return deduped.drop(finding_col)


def compute_text_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words forms one shingle.
    """

    def fingerprint_block(block: pa.Array) -> tuple:
        return (
            np.frombuffer(
                b"".join(_simhash(text, shingle_words) for text in block.to_pylist()),
                "<i8",
            ),
        )

    return map_text_blocks(fingerprint_block, "fingerprint long")["fingerprint"]


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each side is expanded to the grid cells within half the distance, then joined on the cell and filtered by
    Hamming distance. Even near-duplicates share a cell only with their nearest neighbours. Both join inputs
    come directly from a shuffle, so adaptive query execution can split any cell that is still skewed.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "max_distance must be between 0 and 4; the cells to visit grow with its power"
        )
    left = _explode_neighbour_cells(fingerprints, (max_distance + 1) // 2).toDF(
        "a", "cell"
    )
    right = _explode_neighbour_cells(fingerprints, max_distance // 2).toDF("b", "cell")
    is_within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    # Force a sort-merge join: Spark's size estimate ignores the dozens of cells per row and could trigger a broadcast.
    candidates = left.join(right.hint("merge"), "cell")
    return (
        candidates.filter((col("a") < col("b")) & is_within_distance)
        .select("a", "b")
        .distinct()
    )


def _explode_neighbour_cells(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Pair each fingerprint with every cell within Manhattan distance ``radius`` of its own cell.

    A cell encodes the counts 0, 1 and 2 as the bits 00, 01 and 11. Moving to an adjacent cell therefore flips
    one bit, and any flip that does not produce 10 is a valid move.
    """
    low, high = _split_segment_bits(col("fingerprint"))
    origin_cell = low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(64), count)
    ]
    masks_col = lit(np.array(flip_masks, np.uint64).view(np.int64))
    exploded = fingerprints.select(
        "fingerprint", origin_cell.alias("own"), explode(masks_col).alias("move")
    )
    cells = exploded.select(
        "fingerprint", col("own").bitwiseXOR(col("move")).alias("cell")
    )
    low, high = _split_segment_bits(col("cell"))
    return cells.filter(high.bitwiseAND(bitwise_not(low)) == 0)


def _split_segment_bits(bits: Column) -> tuple[Column, Column]:
    return bits.bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT), shiftrightunsigned(
        bits, 1
    ).bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
