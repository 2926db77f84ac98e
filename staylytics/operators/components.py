"""Connected components of a graph given as an edge table.

Large-star / small-star contraction: every node hands its neighbours to the
smallest node it can see, alternately over all neighbours and over the smaller
ones.  Each round shortens every path by a constant factor, so the rounds
needed grow with the logarithm of the longest chain, and the loop simply runs
until a round changes nothing.  The edge table is checkpointed every round to
the shared checkpoint folder, so lineage stays short and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.workspace import checkpoint_root


def _hand_over(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Attach to every (node, other) edge the node's smallest neighbour."""
    return edges.join(smallest, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("root")).withColumn("root", F.least("node", "root"))
    return (
        _hand_over(both, smallest)
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.col("root").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("other").alias("root"))
    handed = _hand_over(edges, smallest).select(F.col("other").alias("node"), F.col("root").alias("other"))
    own = smallest.select("node", F.col("root").alias("other"))
    return handed.where(F.col("node") != F.col("other")).unionByName(own).distinct()


def _state(edges: DataFrame) -> tuple:
    """Edge count and an order-free sum over the edges; equal states are equal tables."""
    digest = F.xxhash64("node", "other").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node of their component.

    ``left`` and ``right`` hold nodes of one orderable type.  Edges with a null
    end and self-loops say nothing and are left out, repeated edges count once.
    Returns (node, component) for every node that has an edge to another node;
    a component's smallest node is included with itself as component."""
    checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    links = (
        edges.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
        .checkpoint()
    )
    before = _state(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    members = links.select("node", F.col("other").alias("component"))
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return members.unionByName(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node of a bipartite graph with the smallest ``right`` value
    of its component.  ``right`` must be orderable (e.g. an integer id).

    Returns (left_labels(left, label), right_labels(right, label))."""
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(left, right).distinct().checkpoint()
    hubs = pairs.groupBy(left).agg(F.min(right).alias("_hub")).checkpoint()
    found = connected_components(pairs.join(hubs, left), "_hub", right).checkpoint()
    nodes = pairs.select(right).distinct()
    right_labels = nodes.join(found.withColumnRenamed("node", right), right, "left").select(
        right, F.coalesce("component", right).alias("label")
    )
    left_labels = hubs.join(
        found.withColumnRenamed("node", "_hub"), "_hub", "left"
    ).select(left, F.coalesce("component", "_hub").alias("label"))
    return left_labels, right_labels
