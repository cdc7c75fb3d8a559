"""A blocked Bloom filter stored as a table, so that both building and probing are distributed.

Each key sets a few bits in a single 64-bit word, so building is a ``bit_or`` per word and probing is a
join on the word index. See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters" (2007).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from orderflow.schemas import LONG, build_schema
from orderflow.sources.folder import Folder
from orderflow.sources.versioned import TableSpec, VersionedTables

# Allocating 16 bits per key and setting 6 gives a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_SET_PER_KEY = 6


class BloomFilter:
    """A persisted set membership filter with no false negatives and a low false positive rate."""

    def __init__(self, folder: Folder):
        words_spec = TableSpec(build_schema(word_count=LONG, word=LONG, bits=LONG))
        self._tables = VersionedTables(folder, {"words": words_spec})

    def build(self, df: DataFrame, key: str) -> None:
        """Rebuild the filter from the values of ``key``, sized by their approximate distinct count."""
        word_count = df.agg(approx_count_distinct(key)).first()[0] // KEYS_PER_WORD + 1
        words = df.groupBy(_word_index(key, word_count).alias("word")).agg(
            bit_or(_bit_mask(key)).alias("bits")
        )
        self._tables.commit(
            replace={"words": words.withColumn("word_count", lit(word_count))}
        )

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is true if the filter might contain the row's key."""
        words = self._tables.read("words")
        first_row = words.select("word_count").first()
        if first_row is None:
            return df.withColumn(output_col, lit(False))
        might_contain = (
            words["bits"].bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
        )
        joined_df = df.join(
            words, _word_index(key, first_row.word_count) == words["word"], "left"
        )
        return joined_df.select(df["*"], might_contain.alias(output_col))


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _bit_mask(key: str) -> Column:
    # A bit position in a 64-bit word takes 6 hash bits, so a single hash supplies all positions.
    digest = xxhash64(lit("bits"), key)
    mask = lit(0).cast(LONG)
    for idx in range(BITS_SET_PER_KEY):
        bit_position = shiftrightunsigned(digest, 6 * idx).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast(LONG), bit_position)
        )
    return mask
