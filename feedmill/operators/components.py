"""Connected components by randomised contraction.

The method is from Boegeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from feedmill.operators.joins import balanced_lookup, pinned_for_lookup
from feedmill.running import pinned, pinned_with, release, run_concurrently

# The graph shrinks with every iteration, so task and file counts are scaled to the edge count.
_EDGES_PER_TASK = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return materialized (node, component) labels for the undirected edges (a, b).

    Each component is labelled with one of its nodes. Every iteration merges each node into a
    representative chosen by hash, which shrinks the graph by a constant fraction. The iteration
    count therefore grows with the logarithm of a component's size, not with its diameter. Rows
    for a high-degree node or a giant component's representative never concentrate in one task,
    and each iteration releases the previous one's tables. ``edges`` is read several times.
    """
    labels = _select_representatives(edges, edge_count := edges.count(), seed=0)
    remaining_edges, edge_count = _contract_edges(edges, edge_count, labels)
    seeds = count(1)
    while edge_count:
        leaders = _select_representatives(remaining_edges, edge_count, next(seeds))
        stale_dfs = (labels, remaining_edges, leaders)
        labels, (remaining_edges, edge_count) = run_concurrently(
            edges.sparkSession,
            partial(_relabel, labels, leaders),
            partial(_contract_edges, remaining_edges, edge_count, leaders),
        )
        release(*stale_dfs)
    release(remaining_edges)
    return labels


def _select_representatives(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_a, hash_b).alias("draw"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("leader"),
    )
    min_hash_node = F.min(struct("draw", "leader"))["leader"]
    leaders = candidates.groupBy("node").agg(min_hash_node.alias("component"))
    return pinned_for_lookup(leaders.coalesce(edge_count // _EDGES_PER_TASK + 1))


def _contract_edges(
    edges: DataFrame, edge_count: int, leaders: DataFrame
) -> tuple[DataFrame, int]:
    """Return the deduplicated edges between different representatives, and their count."""
    for endpoint in ("a", "b"):
        joined_df = balanced_lookup(
            edges.withColumnRenamed(endpoint, "node"), leaders, ["node"]
        )
        edges = joined_df.drop("node").withColumnRenamed("component", endpoint)
    cross_edges = edges.filter(col("a") != col("b"))
    canonical_edges = cross_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    distinct_edges = canonical_edges.distinct().coalesce(
        edge_count // _EDGES_PER_TASK + 1
    )
    remaining_edges, metrics = pinned_with(distinct_edges, edges=F.count("*"))
    return remaining_edges, metrics["edges"]


def _relabel(labels: DataFrame, leaders: DataFrame) -> DataFrame:
    """Relabel each node with the representative that its component was merged into."""
    members = labels.select(col("node").alias("member"), col("component").alias("node"))
    joined_df = balanced_lookup(members, leaders, ["node"])
    component = coalesce("component", "node").alias("component")
    return pinned(joined_df.select(col("member").alias("node"), component))
