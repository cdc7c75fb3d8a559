"""Algorithms on undirected graphs, represented as one ``(a, b)`` row per edge.

Neighbours are only aggregated or joined, never collected into arrays, so nodes can have any degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    stack,
    xxhash64,
)

from orderflow.operators.lookup import lookup_join
from orderflow.sources.scratch import materialize, release

# Iterations in one query plan reuse a single shuffle of the edges. Scores are materialized between plans.
ITERATIONS_PER_PLAN = 5


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = 100_000,
) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``degree`` and PageRank ``score``, using the edge ``weight``.

    To avoid skewed join keys, a high-degree node's edges are sharded and its score is replicated to each shard.
    """
    directed_edges = _symmetrize_edges(materialize(edges))
    node_aggs = (count("*").alias("degree"), F.sum("weight").alias("strength"))
    nodes = materialize(directed_edges.groupBy("node").agg(*node_aggs))
    node_count = max(nodes.count(), 1)
    shard_count = ceil(col("degree") / edges_per_shard)
    hubs = nodes.select(
        col("node").alias("neighbour"), shard_count.alias("shards")
    ).filter("shards > 1")
    shard_id = pmod(xxhash64("node"), coalesce("shards", lit(1)))
    sharded_edges = lookup_join(directed_edges, hubs, ["neighbour"], "left").withColumn(
        "shard", shard_id
    )
    new_score = (1 - damping) / node_count + damping * F.sum(
        col("flow") * col("weight")
    )

    scores = materialized_scores = nodes.withColumn("score", lit(1 / node_count))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
            release(materialized_scores)
            materialized_scores = scores
        outflow = scores.select(
            col("node").alias("neighbour"),
            explode(sequence(lit(0), shard_count - 1)).alias("shard"),
            (col("score") / col("strength")).alias("flow"),
        )
        # Edges are symmetric, so incoming edges also give a node's degree and strength without an extra join.
        inflow = sharded_edges.join(outflow, ["neighbour", "shard"])
        scores = inflow.groupBy("node").agg(*node_aggs, new_score.alias("score"))
    return scores.select("node", "degree", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, labelled by the component's minimum node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). A path graph converges in a logarithmic number of steps rather than one per edge.
    """
    edges = materialize(edges.select("a", "b"))
    while True:
        directed_edges = _symmetrize_edges(edges)
        nodes = _find_min_neighbours(directed_edges)
        # Converged when every component is a star: any node with a smaller neighbour has degree 1.
        if nodes.filter("least < node AND count > 1").isEmpty():
            release(edges)
            return nodes.select("node", col("least").alias("component"))
        large_stars = lookup_join(
            directed_edges.filter("neighbour > node"), nodes, ["node"], key_counts=nodes
        )
        large_star_edges = materialize(
            large_stars.select("neighbour", "least").toDF("node", "neighbour")
        )
        release(edges, nodes)
        edges = _run_small_star_step(large_star_edges)
        release(large_star_edges)


def _find_min_neighbours(directed_edges: DataFrame) -> DataFrame:
    min_node = least(F.min("neighbour"), "node")
    return materialize(
        directed_edges.groupBy("node").agg(
            min_node.alias("least"), count("*").alias("count")
        )
    )


def _run_small_star_step(large_star_edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum node among them."""
    nodes = _find_min_neighbours(large_star_edges)
    rewired_edges = lookup_join(
        large_star_edges, nodes, ["node"], key_counts=nodes
    ).filter("neighbour > least")
    small_stars = rewired_edges.select("neighbour", "least").union(
        nodes.select("node", "least")
    )
    edges = materialize(small_stars.distinct().toDF("a", "b"))
    release(nodes)
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    return edges.select(endpoints, *edges.drop("a", "b").columns)
