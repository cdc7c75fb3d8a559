"""Test skew-safe operators against brute-force results, with data partitioned as it would be on a cluster."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from orderflow.audits.topic import find_offset_gaps
from orderflow.operators import lookup, ordered
from orderflow.operators.graph import connected_components, page_rank
from orderflow.operators.itemsets import frequent_itemsets, find_frequent_pairs
from orderflow.schemas import LONG, MESSAGE_SCHEMA, STRING, build_schema
from orderflow.sources.tables import create_local_df
from tests.rows import BASE_TIME, values

pytestmark = pytest.mark.usefixtures("as_if_large")

_rng = random.Random(3)
GROUPS = {
    name: _rng.choices([1, 2, 9], [6, 1, 1], k=size)
    for name, size in {"": 1, "hot": 200, "z": 30}.items()
}
BASKETS = [
    _rng.sample(range(40), size) for size in [40, 25, 12, 9, 9, 8, 6, 5, *[3] * 30, 1]
]


@pytest.fixture
def rows(spark):
    records = [
        (group, position, value)
        for group, series in GROUPS.items()
        for position, value in enumerate(series)
    ]
    return create_local_df(
        spark, reversed(records), build_schema(group=STRING, place=LONG, value=LONG)
    )


@pytest.fixture
def members(spark):
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(BASKETS) for item in basket
    ]
    return create_local_df(spark, basket_items, build_schema(basket=LONG, item=LONG))


def collect_by_group(df, column: str) -> dict:
    sorted_rows = values(df, "group", "place", column)
    return {
        group: [row[-1] for row in group_rows]
        for group, group_rows in groupby(sorted_rows, key=lambda row: row[0])
    }


def count_frequent_itemsets(min_support: int, size: int) -> dict:
    counts = Counter(
        subset for basket in BASKETS for subset in combinations(sorted(basket), size)
    )
    return {subset: count for subset, count in counts.items() if count >= min_support}


def test_running_sums_span_partition_boundaries(rows):
    summed = ordered.with_running_sums(rows, ["group"], ["place"], ["value"])
    assert collect_by_group(summed, "running_value") == {
        group: list(accumulate(series)) for group, series in GROUPS.items()
    }
    assert set(values(summed, "group", "group_value")) == {
        (group, sum(series)) for group, series in GROUPS.items()
    }


def test_skewed_group_is_balanced_across_partitions(rows):
    summed = ordered.with_running_sums(rows, ["group"], ["place"], ["value"])
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in summed.select(
            spark_partition_id(), "running_value"
        ).collect()
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 2 * min(
        partition_sizes.values()
    )


def test_lag_spans_partition_boundaries(rows):
    lagged = ordered.with_lag(rows, ["group"], ["place"], ["value"])
    assert collect_by_group(lagged, "previous_value") == {
        group: [None, *series[:-1]] for group, series in GROUPS.items()
    }


def test_run_numbers_span_partition_boundaries(rows):
    numbered = ordered.with_run_numbers(rows, ["group"], ["place"], "value", "run")
    assert collect_by_group(numbered, "run") == {
        group: [
            run_number
            for run_number, (_, run) in enumerate(groupby(series), 1)
            for _ in run
        ]
        for group, series in GROUPS.items()
    }


def test_percentiles_are_exact(rows):
    scaled = rows.withColumn("value", col("value") * (col("place") % 50))
    summary = ordered.summarize_distribution(
        scaled, ["group"], "value", {"median": 50, "high": 95}
    )
    percentiles = (
        ordered.interpolate_percentile(col(name)).alias(name)
        for name in ("median", "high")
    )
    for group, *stats in values(summary.select("group", "mean", *percentiles)):
        series = [
            value * (position % 50) for position, value in enumerate(GROUPS[group])
        ]
        assert stats == pytest.approx(
            [np.mean(series), *np.percentile(series, [50, 95])]
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_without_partition_skew(spark, monkeypatch, how):
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5)
    skewed_key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL ELSE id END AS key"
    )
    events = spark.range(0, 800, numPartitions=100).selectExpr(skewed_key_expr)
    lookup_df = spark.range(400).selectExpr("id key", "-id")
    joined = lookup.lookup_join(events, lookup_df, ["key"], how)
    assert values(joined) == values(events.join(lookup_df, "key", how))
    assert max(Counter(values(joined.select(spark_partition_id()))).values()) < 150


def test_finds_offset_gaps_within_and_between_blocks(spark):
    messages = create_local_df(
        spark,
        [(BASE_TIME, 0, offset, None) for offset in (-5, 2, 3, 4, 6, 7, 17, 20)],
        MESSAGE_SCHEMA,
    )
    gaps = values(
        find_offset_gaps(messages, offsets_per_block=4), "first_missing", "last_missing"
    )
    assert gaps == [(-4, 1), (5, 5), (8, 16), (18, 19)]


@pytest.mark.parametrize("min_support", [2, 4])
def test_pair_counts_are_exact_when_baskets_exceed_the_block_size(members, min_support):
    actual = {
        (a, b): support
        for a, b, support in values(
            find_frequent_pairs(members, min_support, block_size=4)
        )
    }
    assert actual == count_frequent_itemsets(min_support, 2)


def test_oversized_basket_does_not_cause_pair_explosion(spark):
    large_basket = spark.range(100_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    small_basket = create_local_df(
        spark, [(1, 5), (1, 99_999)], build_schema(basket=LONG, item=LONG)
    )
    assert values(find_frequent_pairs(large_basket.unionByName(small_basket), 2)) == [
        (5, 99_999, 2)
    ]


def test_finds_frequent_itemsets_of_all_sizes(members):
    assert count_frequent_itemsets(4, 3) and not count_frequent_itemsets(4, 6)
    expected = {
        subset: count
        for size in range(2, 6)
        for subset, count in count_frequent_itemsets(4, size).items()
    }
    assert {
        tuple(items): support
        for items, support in values(frequent_itemsets(members, 4))
    } == expected


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = [(node, node + 1) for node in range(60)]
    star = [(150, leaf) for leaf in range(100, 130)]
    edges = create_local_df(
        spark,
        [*chain, *star, (201, 200), (201, 202), (202, 200)],
        build_schema(a=LONG, b=LONG),
    )
    nodes = [*range(61), *range(100, 130), 150, 200, 201, 202]
    assert values(connected_components(edges)) == [
        (node, node // 100 * 100) for node in nodes
    ]


def test_page_rank_equals_power_iteration(spark):
    edges = [(0, 1, 2), (0, 2, 5), (1, 2, 1), (2, 3, 7), (4, 5, 2)]
    weights = np.zeros((6, 6))
    scores = np.full(6, 1 / 6)
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * weights @ (scores / weights.sum(axis=0))
    graph = create_local_df(spark, edges, build_schema(a=LONG, b=LONG, weight=LONG))
    ranked = page_rank(graph, iterations=7, edges_per_shard=2)
    assert [score for _, score in values(ranked, "node", "score")] == pytest.approx(
        scores
    )
