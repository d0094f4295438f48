"""Connected components of large graphs, as rounds of DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.session import checkpoint_root


def _star(arcs: DataFrame) -> DataFrame:
    """Point every neighbour ``b`` of each node ``a`` at the smallest neighbour, or at ``a`` if that is smaller."""
    hubs = arcs.groupBy("a").agg(F.min("b").alias("hub")).select("a", F.least("a", "hub").alias("hub"))
    return arcs.join(hubs, "a")


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each node of an edge list with the smallest node it can reach.

    Returns (node, component) for every non-null node that an edge names; an
    edge from a node to itself, or with one null end, only names its node.

    Each round first links the larger neighbours of every node to its smallest
    neighbour, then the smaller ones, which turns any graph into stars in a
    number of rounds that grows with the logarithm of its size, however long
    its paths are. Smallest neighbours are aggregated before the shuffle, so a
    node with very many edges is no burden for one task. Rounds are
    checkpointed in the session's shared checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).checkpoint()
    nodes = pairs.select("a").union(pairs.select("b")).where(F.col("a").isNotNull()).distinct()
    links = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct()
        small = _star(large)
        links = (
            small.select("a", F.col("hub").alias("b"))
            .union(small.where("b <> hub").select(F.col("b").alias("a"), F.col("hub").alias("b")))
            .distinct()
            .checkpoint()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return (
        nodes.withColumnRenamed("a", "node")
        .join(roots, "node", "left")
        .select("node", F.coalesce("root", "node").alias("component"))
    )


def connected_components(edges: DataFrame, entity: str, key: str) -> DataFrame:
    """Label every entity with the smallest entity id reachable through shared keys.

    ``edges`` holds (entity, key) pairs. Every entity of a key is linked to the
    key's smallest entity, so a key shared by very many entities adds one link
    for each of them. Returns (entity, component).
    """
    pairs = edges.select(F.col(entity).alias("node"), F.col(key).alias("key"))
    first = pairs.groupBy("key").agg(F.min("node").alias("first"))
    return components(pairs.join(first, "key", "left"), "node", "first").select(
        F.col("node").alias(entity), F.col("component")
    )
