"""Frequent itemset mining with exact support counts for baskets of any size.

``basket_items`` must contain distinct, non-null ``(basket, item)`` rows. It is scanned several times,
so it should be materialized.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from orderflow.operators.lookup import join_many_to_many, lookup_join
from orderflow.operators.ordered import top_n_per_group
from orderflow.sources.scratch import materialize, release

BLOCK_SIZE = 256
# Counts are exact for any value. Each skip reduces the pairs from large baskets but costs a lookup per candidate.
MAX_SKIPPED_BASKETS = 8
BASKET_ITEM_COLUMNS = ["basket", "item"]
PAIR_COLUMNS = ["item_a", "item_b"]


def count_item_supports(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(count("*").alias("support"))


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` found in at least ``min_support`` baskets, with their ``support``.

    Pairs are generated directly only for baskets of up to ``block_size`` items. Larger baskets, such as a
    standing order for the whole catalogue, go through a prefix filter (Chaudhuri, Ganti and Kaushik, 2006):
    each item skips its largest baskets, always fewer than ``min_support``. A frequent pair is still
    generated from its smallest common basket, so skipped baskets are checked only for candidate pairs.
    """
    large_baskets = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > block_size)
    )
    if large_baskets.isEmpty():
        return _count_pair_supports(
            _generate_small_basket_pairs(basket_items), at_least=min_support
        )

    large_baskets = materialize(large_baskets)
    frequent_items = count_item_supports(basket_items).filter(
        col("support") >= min_support
    )
    large_basket_items = materialize(
        lookup_join(
            lookup_join(basket_items, large_baskets, ["basket"]),
            frequent_items,
            ["item"],
            "left_semi",
        )
    )
    max_skips = min(min_support - 1, MAX_SKIPPED_BASKETS)
    largest_per_item = top_n_per_group(
        large_basket_items, ["item"], [desc("size"), "basket"], max_skips, "place"
    )
    skipped_items = materialize(largest_per_item.select(*BASKET_ITEM_COLUMNS))
    small_basket_pairs = _generate_small_basket_pairs(
        lookup_join(basket_items, large_baskets, ["basket"], "left_anti")
    )
    large_basket_pairs = _generate_pairs_by_block(
        materialize(
            large_basket_items.join(skipped_items, BASKET_ITEM_COLUMNS, "left_anti")
        ),
        block_size,
    )
    # Both items rank baskets in the same order, so a pair's support is undercounted by at most max_skips.
    candidates = materialize(
        _count_pair_supports(
            small_basket_pairs.unionByName(large_basket_pairs),
            at_least=min_support - max_skips,
        )
    )
    skipped_pairs = _find_skipped_cooccurrences(
        candidates, skipped_items, large_basket_items
    ).select(*PAIR_COLUMNS, lit(1).alias("support"))
    supports = (
        candidates.unionByName(skipped_pairs)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("support").alias("support"))
    )
    return supports.filter(col("support") >= min_support)


def with_item_supports(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Add ``support_a`` and ``support_b``, the number of baskets containing each item of a pair."""
    supports = materialize(count_item_supports(basket_items))
    with_support_a = lookup_join(
        materialize(pairs), supports.toDF("item_a", "support_a"), ["item_a"]
    )
    return lookup_join(with_support_a, supports.toDF("item_b", "support_b"), ["item_b"])


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return every sorted set of two or more ``items`` found in at least ``min_support`` baskets.

    Itemsets grow by one item per level, as in Eclat (Zaki, 2000). Only candidates are checked against the
    baskets, which avoids collecting baskets or enumerating their subsets. Each itemset starts from its
    least frequent item to reduce the number of baskets to check.
    """
    pairs = with_item_supports(
        find_frequent_pairs(basket_items, min_support, block_size), basket_items
    )
    items_by_support = when(
        col("support_a") <= col("support_b"), array(*PAIR_COLUMNS)
    ).otherwise(array(*reversed(PAIR_COLUMNS)))
    level = materialize(pairs.select(items_by_support.alias("items"), "support"))
    levels = [level]
    singletons = basket_items.select("basket", array("item").alias("items"))
    supporting_baskets = _find_supporting_baskets(level, singletons, basket_items)
    while True:
        candidates = materialize(_generate_candidates(level, levels[0]))
        candidate_baskets = materialize(
            _find_supporting_baskets(candidates, supporting_baskets, basket_items)
        )
        release(candidates, supporting_baskets)
        supporting_baskets = candidate_baskets
        supports = supporting_baskets.groupBy("items").agg(count("*").alias("support"))
        level = materialize(supports.filter(col("support") >= min_support))
        if level.isEmpty():
            release(supporting_baskets, level)
            return reduce(DataFrame.unionByName, levels).withColumn(
                "items", sort_array("items")
            )
        levels.append(level)


def _count_pair_supports(pairs: DataFrame, at_least: int) -> DataFrame:
    return (
        pairs.groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("support"))
        .filter(col("support") >= at_least)
    )


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("place", "item_a"))
        .select(
            "item_a",
            explode(F.slice("items", col("place") + 2, size("items"))).alias("item_b"),
        )
    )


def _generate_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Hash each basket's items into blocks and self-join them, with a separate join key per pair of blocks."""
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    replicated_items = lookup_join(basket_items, block_counts, ["basket"]).select(
        "basket",
        pmod(xxhash64("item"), col("blocks")).alias("own"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other"),
        "item",
    )
    # The join has a high fan-out, so prevent Spark from broadcasting it or coalescing it into a few tasks.
    join_keys = ["basket", "block_a", "block_b"]
    partition_count = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left = replicated_items.toDF("basket", "block_a", "block_b", "item_a").repartition(
        partition_count, *join_keys
    )
    right = replicated_items.toDF("basket", "block_b", "block_a", "item_b").repartition(
        partition_count, *join_keys
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("item_a < item_b")
        .select(*PAIR_COLUMNS)
    )


def _find_skipped_cooccurrences(
    pairs: DataFrame, skipped_items: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per pair and basket where both items occur and the prefix filter skipped at least one."""

    def find_cooccurrences(skipped_col: str, other_col: str) -> DataFrame:
        candidates = lookup_join(
            pairs, skipped_items.withColumnRenamed("item", skipped_col), [skipped_col]
        )
        matches = lookup_join(
            candidates,
            basket_items.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )
        return matches.select(*PAIR_COLUMNS, "basket")

    return (
        find_cooccurrences("item_a", "item_b")
        .unionByName(find_cooccurrences("item_b", "item_a"))
        .distinct()
    )


def _split_last_item(itemsets: DataFrame, last_item_col: str) -> DataFrame:
    prefix = F.slice("items", 1, size("items") - 1)
    return itemsets.select(
        prefix.alias("items"), element_at("items", -1).alias(last_item_col)
    )


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate ``prefix + x + y`` where ``prefix + x``, ``prefix + y`` and the pair ``x, y`` are all frequent."""
    extensions = pairs.select(col("items")[0].alias("x"), col("items")[1].alias("y"))
    return (
        join_many_to_many(_split_last_item(itemsets, "x"), extensions, ["x"])
        .join(_split_last_item(itemsets, "y"), ["items", "y"], "left_semi")
        .select(concat("items", array("x", "y")).alias("items"))
    )


def _find_supporting_baskets(
    itemsets: DataFrame, prefix_baskets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Find the baskets containing each itemset, given those containing its prefix (all but the last item)."""
    return (
        lookup_join(prefix_baskets, _split_last_item(itemsets, "item"), ["items"])
        .join(basket_items, BASKET_ITEM_COLUMNS, "left_semi")
        .select("basket", array_append("items", col("item")).alias("items"))
    )
