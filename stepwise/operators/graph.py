"""Connected components of a graph given as an edge table.

Each round replaces edges in two steps: every node points its larger neighbours
at the smallest node it knows, then its smaller ones. Components shrink to stars
around their smallest node in a number of rounds that grows with the logarithm
of the longest path, so long chains need no round limit. Rounds are aggregates
and joins over edges, checkpointed to the shared checkpoint folder. Lookups are
checkpointed before they are joined, so that adaptive execution can deal the edges of
a node with very many out to several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`node` and `component` (its component's smallest node) for every node that is not the smallest itself.

    Nodes may have any orderable type. Edges with a null end and loops link nothing.
    """
    checkpoint_dir(edges.sparkSession)
    current = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = seen
        current = _toward_smaller(_toward_larger(current)).checkpoint()


def _toward_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _toward_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    others = edges.join(smallest, "u").where("v > m").select("v", "m")
    return smallest.select("u", "m").union(others).toDF("u", "v").distinct()


def connected_groups(edges: DataFrame, node: str, link: str) -> DataFrame:
    """One row per node: `group_id` (smallest node id of its component) and `group_size`.

    `edges` holds (node, link) pairs; nodes sharing a link value are connected. A
    node whose links are all null is alone. A link shared by many nodes costs one
    edge per node: each is tied to the link's smallest node.
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(link).alias("l")).where(F.col("n").isNotNull()).distinct()
    checkpoint_dir(edges.sparkSession)
    first = pairs.where(F.col("l").isNotNull()).groupBy("l").agg(F.min("n").alias("first")).checkpoint()
    found = connected_components(pairs.join(first, "l").select("n", "first"), "n", "first")
    labels = (
        pairs.select(F.col("n").alias("node")).distinct().join(found, "node", "left")
        .select("node", F.coalesce("component", "node").alias("group_id"))
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select(F.col("node").alias(node), "group_id", "group_size")
