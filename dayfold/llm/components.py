"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` with the smallest id it can reach.

    ``edges`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-loops do not matter, and edges with a null end are ignored. Returns
    ``id`` and ``component`` for the nodes with an edge to another node.

    Alternates two steps until nothing moves: each node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    Both are a grouped minimum and a join, so a node with very many edges is
    pre-aggregated and its rows can be split; each pass is checkpointed.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
             .distinct().checkpoint())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("near").alias("node"),
                                              F.col("node").alias("near")))
        root = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        links = (both.where("near > node").join(root, "node")
                 .select(F.col("near").alias("node"), F.col("root").alias("near")).distinct())
        root = links.groupBy("node").agg(F.min("near").alias("root"))
        links = (links.join(root, "node").where("near <> root")
                 .select(F.col("near").alias("node"), F.col("root").alias("near"))
                 .unionByName(root.withColumnRenamed("root", "near"))
                 .distinct().checkpoint())
    return (links.select(F.col("node").alias("id"), F.col("near").alias("component"))
            .unionByName(links.select(F.col("near").alias("id"), F.col("near").alias("component")).distinct()))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, near))")).first())
