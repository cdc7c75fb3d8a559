"""Recommend new products that each customer is likely to order next."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from orderflow.analytics.baskets import get_basket_items
from orderflow.functions.events import is_item_event
from orderflow.functions.timestamps import DAY
from orderflow.models.fitting import get_holdout_cutoff
from orderflow.operators.itemsets import find_frequent_pairs
from orderflow.operators.lookup import join_many_to_many, lookup_join
from orderflow.operators.ordered import (
    top_n_per_group,
    with_row_numbers,
    with_running_sums,
)
from orderflow.sources.scratch import materialize, release

MIN_PAIR_SUPPORT = 2
# Performance tuning only; these do not affect the results. The first two are multiples of the list size.
_INITIAL_RULE_DEPTH = 3
_MAX_SHORTLIST_SIZE = 32
_DEPTH_GROWTH_FACTOR = 4
_PURCHASES_PER_LANE = 1000
_RANKS_PER_ROW = 10_000
_PURCHASE_KEY = ["customer", "product_id"]


def recommend_products(
    silver: DataFrame, list_size: int = 10, held_out: timedelta = 14 * DAY
) -> DataFrame:
    """Recommend ``list_size`` unpurchased products to each customer with a purchase by the cutoff.

    Each purchase adds to the scores of the products linked to it by association rules. All other products
    follow by popularity, so a list is short only if the catalogue has too few products.

    A best seller gains both buyers and rules as the history grows, so exhaustive scoring would be quadratic.
    A threshold algorithm (Fagin, Lotem and Naor, 2001) gives the same results: rules are scanned by descending
    weight, at increasing depth per customer, until the unscanned rules cannot move a product from outside the
    shortlist into the top N. The unscanned rules are then looked up only for the remaining candidates.
    """
    train_events = silver.filter(
        col("processing_timestamp") <= get_holdout_cutoff(silver, held_out)
    )
    purchases = _count_purchases(train_events)
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    popularity_ranks = materialize(
        with_row_numbers(buyer_counts, [desc("buyers"), "product_id"], "popularity")
    )
    rules = _with_rule_depth(
        materialize(mine_association_rules(get_basket_items(train_events)))
    )
    results = []
    depth = _INITIAL_RULE_DEPTH * list_size
    while True:
        scanned_rules = rules.filter(col("depth") <= depth)
        unscanned_rules = rules.filter(col("depth") > depth)
        pending_purchases = materialize(
            lookup_join(
                purchases, rules.filter(col("depth") == depth + 1), ["product_id"]
            )
        )
        top_candidates = _rank_top_candidates(
            _build_score_contributions(
                purchases, scanned_rules, popularity_ranks, list_size
            ),
            min(depth, _MAX_SHORTLIST_SIZE * list_size),
        )
        customers = materialize(
            _prune_candidates(top_candidates, pending_purchases, list_size)
        )
        resolved = customers.filter("contenders IS NOT NULL")
        unresolved = customers.filter("contenders IS NULL")
        results.append(
            materialize(
                _rank_top_candidates(
                    _complete_candidate_scores(
                        resolved, pending_purchases, unscanned_rules
                    ),
                    list_size,
                )
            )
        )
        remaining = materialize(
            lookup_join(
                purchases, unresolved.select("customer"), ["customer"], "left_semi"
            )
        )
        release(purchases, pending_purchases, customers)
        if remaining.isEmpty():
            release(remaining, rules, popularity_ranks)
            return reduce(DataFrame.unionByName, results).select(
                "customer.customer_id", "rec_rank", "product_id"
            )
        purchases = remaining
        depth = depth * _DEPTH_GROWTH_FACTOR


def mine_association_rules(basket_items: DataFrame) -> DataFrame:
    """Mine ``product_id`` -> ``suggests`` rules, where ``weight`` is the pair's support normalised per antecedent."""
    directed_pairs = stack(lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "product_id", "suggests"
    )
    rules = materialize(find_frequent_pairs(basket_items, MIN_PAIR_SUPPORT)).select(
        directed_pairs, "support"
    )
    totals = rules.groupBy("product_id").agg(F.sum("support").alias("total"))
    weighted_rules = lookup_join(rules, totals, ["product_id"]).withColumn(
        "weight", col("support") / col("total")
    )
    return weighted_rules.select("product_id", "suggests", "weight")


def _count_purchases(silver: DataFrame) -> DataFrame:
    """Count purchases per customer and product (``times``) and distinct products per customer (``owned``)."""
    # Wrap the customer ID in a struct to make joins on it null-safe.
    items = silver.filter(is_item_event("product_id")).select(
        struct("customer_id").alias("customer"), "product_id"
    )
    purchase_counts = materialize(
        items.groupBy(*_PURCHASE_KEY).agg(count("*").alias("times"))
    )
    product_counts = purchase_counts.groupBy("customer").agg(count("*").alias("owned"))
    purchases = materialize(lookup_join(purchase_counts, product_counts, ["customer"]))
    release(purchase_counts)
    return purchases


def _with_rule_depth(rules: DataFrame) -> DataFrame:
    """Add ``depth``, the 1-based rank of each product's rules by descending weight."""
    sort_order = [desc("weight"), "suggests"]
    ranked_rules = with_running_sums(
        rules.withColumn("rules", lit(1)), ["product_id"], sort_order, ["rules"]
    )
    return materialize(
        ranked_rules.select(*rules.columns, col("running_rules").alias("depth"))
    )


def _vote_score() -> Column:
    # Cast to decimal so that ties and bounds do not depend on summation order.
    return (sqrt("times") * col("weight")).cast("decimal(18,9)")


def _score_rule_matches(matches: DataFrame) -> DataFrame:
    """Compute the score contribution (``votes``) of each joined purchase and rule."""
    return matches.select(
        "customer",
        "owned",
        col("suggests").alias("product_id"),
        _vote_score().alias("votes"),
    )


def _build_score_contributions(
    purchases: DataFrame, rules: DataFrame, popularity_ranks: DataFrame, list_size: int
) -> DataFrame:
    """Union the ranking signals: rule scores (``votes``), ``popularity`` and the ``bought`` exclusion flag."""
    rule_scores = _score_rule_matches(
        join_many_to_many(purchases, rules, ["product_id"])
    )
    popular = _get_popular_candidates(purchases, popularity_ranks, list_size)
    purchased = purchases.select(*_PURCHASE_KEY, "owned", lit(True).alias("bought"))
    return rule_scores.unionByName(popular, allowMissingColumns=True).unionByName(
        purchased, allowMissingColumns=True
    )


def _rank_top_candidates(contributions: DataFrame, limit: int) -> DataFrame:
    """Aggregate score contributions and return each customer's top unpurchased products with their ``rec_rank``."""
    # Partition by customer so each task emits only its top candidates. Salting spreads out skewed (shared) accounts.
    salt = pmod(xxhash64("product_id"), ceil(col("owned") / _PURCHASES_PER_LANE))
    candidates = (
        contributions.withColumn("lane", salt)
        .repartition("customer", "lane")
        .groupBy(*_PURCHASE_KEY, "owned", "lane")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("popularity").alias("popularity"),
            count("bought").alias("bought"),
        )
        .filter(col("bought") == 0)
    )
    sort_order = [desc_nulls_last("votes"), asc_nulls_last("popularity"), "product_id"]
    return top_n_per_group(
        candidates.drop("lane", "bought"), ["customer"], sort_order, limit, "rec_rank"
    )


def _prune_candidates(
    top_candidates: DataFrame, pending_purchases: DataFrame, list_size: int
) -> DataFrame:
    """Return each customer's shortlisted candidates that can still reach the top N as ``contenders``.

    ``contenders`` is null while a product outside the shortlist could also reach it. ``pending_purchases``
    holds the purchases with unscanned rules, each joined to its highest-weight one. The sum of those scores is an
    upper bound on any product's gain, and no product outside the shortlist currently outscores its last entry.
    """
    max_gains = pending_purchases.groupBy("customer").agg(
        F.sum(_vote_score()).alias("gain")
    )
    shortlists = top_candidates.groupBy("customer", "owned").agg(
        sort_array(
            collect_list(struct("rec_rank", "product_id", "votes", "popularity"))
        ).alias("leaders"),
        F.max(when(col("rec_rank") == list_size, col("votes"))).alias("needed"),
        F.min(coalesce("votes", lit(0))).alias("outsider"),
    )
    max_gain = col("gain")
    threshold = col("needed")
    viable_candidates = F.filter(
        "leaders", lambda candidate: candidate["votes"] + max_gain >= threshold
    )
    is_shortlist_complete = col("outsider") + max_gain < threshold
    candidates = when(max_gain.isNull(), F.slice("leaders", 1, list_size)).when(
        is_shortlist_complete, viable_candidates
    )
    return shortlists.join(max_gains, "customer", "left").select(
        "customer", "owned", candidates.alias("contenders")
    )


def _complete_candidate_scores(
    customers: DataFrame, pending_purchases: DataFrame, unscanned_rules: DataFrame
) -> DataFrame:
    """Union the candidates' partial scores with their remaining contributions from ``unscanned_rules``."""
    partial_scores = customers.select("customer", "owned", inline("contenders")).drop(
        "rec_rank"
    )
    candidate_ids = customers.select(
        "customer", col("contenders.product_id").alias("names")
    )
    rule_lookups = lookup_join(pending_purchases, candidate_ids, ["customer"]).select(
        *_PURCHASE_KEY, "owned", "times", explode("names").alias("suggests")
    )
    remaining_scores = _score_rule_matches(
        rule_lookups.join(unscanned_rules, ["product_id", "suggests"])
    )
    return partial_scores.unionByName(
        remaining_scores, allowMissingColumns=True
    ).withColumn("bought", lit(None).cast("boolean"))


def _get_popular_candidates(
    purchases: DataFrame, popularity_ranks: DataFrame, list_size: int
) -> DataFrame:
    """Return enough of the most popular products per customer to fill a list after excluding their purchases."""
    depths = (
        purchases.select("customer", "owned")
        .distinct()
        .withColumn("depth", col("owned") + list_size)
    )
    # Explode in two steps so that a shared account's large rank range is spread across tasks.
    rank_chunks = depths.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(_RANKS_PER_ROW)))
    )
    ranks = explode(
        sequence("start", least("depth", col("start") + _RANKS_PER_ROW - 1))
    )
    candidate_ranks = rank_chunks.repartition("customer", "start").select(
        "customer", "owned", ranks.alias("popularity")
    )
    return lookup_join(candidate_ranks, popularity_ranks, ["popularity"]).select(
        *_PURCHASE_KEY, "owned", "popularity"
    )
