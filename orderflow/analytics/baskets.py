"""Market basket analysis. A basket is the set of products in an order's item events."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, size

from orderflow.functions.events import is_item_event
from orderflow.operators.graph import connected_components, page_rank
from orderflow.operators.itemsets import (
    PAIR_COLUMNS,
    frequent_itemsets,
    find_frequent_pairs,
    with_item_supports,
)
from orderflow.operators.lookup import lookup_join
from orderflow.sources.scratch import materialize


def get_basket_items(silver: DataFrame) -> DataFrame:
    """Materialize the distinct order and product id pairs as ``(basket, item)`` rows."""
    items = silver.filter(is_item_event("product_id")).select("order_id", "product_id")
    return materialize(items.toDF("basket", "item").distinct())


def compute_pair_affinity(silver: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs in at least ``min_orders`` baskets."""
    basket_items = get_basket_items(silver)
    pair_support = col("support")
    support_a = col("support_a")
    support_b = col("support_b")
    return with_item_supports(
        find_frequent_pairs(basket_items, min_orders), basket_items
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_support.alias("pair_orders"),
        support_a.alias("a_orders"),
        support_b.alias("b_orders"),
        (pair_support / support_a).alias("confidence_a_to_b"),
        (pair_support / support_b).alias("confidence_b_to_a"),
        (pair_support / support_a * _count_baskets(basket_items) / support_b).alias(
            "lift"
        ),
    )


def compute_product_pagerank(silver: DataFrame, min_orders: int = 2) -> DataFrame:
    """Compute PageRank on the product co-purchase graph, with edges weighted by shared basket count."""
    edges = (
        find_frequent_pairs(get_basket_items(silver), min_orders)
        .select(*PAIR_COLUMNS, "support")
        .toDF("a", "b", "weight")
    )
    return page_rank(edges).toDF("product_id", "neighbours", "score")


def cluster_products(
    silver: DataFrame, min_orders: int = 2, min_jaccard: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Cluster products into families using the connected components of the co-purchase graph.

    Two products have an edge if they share at least ``min_orders`` baskets and the Jaccard similarity of their
    basket sets is at least ``min_jaccard``. An isolated product forms its own family.
    """
    basket_items = get_basket_items(silver)
    intersection_size = col("support")
    union_size = col("support_a") + col("support_b") - col("support")
    pairs = with_item_supports(
        find_frequent_pairs(basket_items, min_orders), basket_items
    )
    similar_pairs = pairs.filter(
        intersection_size * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )
    components = connected_components(
        similar_pairs.select(*PAIR_COLUMNS).toDF("a", "b")
    ).toDF("product_id", "family_id")
    families = lookup_join(
        components,
        components.groupBy("family_id").agg(count("*").alias("family_size")),
        ["family_id"],
    )
    products = basket_items.select(col("item").alias("product_id")).distinct()
    return products.join(families, "product_id", "left").select(
        "product_id",
        coalesce("family_id", "product_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def find_frequent_itemsets(
    silver: DataFrame, min_orders: int = 3, min_share: Fraction = Fraction(5, 10_000)
) -> DataFrame:
    """Find all sets of two or more products in at least ``min_orders`` baskets and ``min_share`` of all baskets."""
    basket_items = get_basket_items(silver)
    min_support = max(min_orders, math.ceil(min_share * _count_baskets(basket_items)))
    return frequent_itemsets(basket_items, min_support).select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        col("support").alias("order_count"),
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()
