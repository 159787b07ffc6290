"""Connected components of a link table, by alternating star contractions.

Every round links each node's neighbours to the smallest of them, first the
larger neighbours, then the smaller ones, until only stars remain (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014).  Each round is
partial aggregates and equi-joins, so a node with very many links is combined
before its shuffle and split in its join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsieve.llm.lineage import cut


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``(a, b)`` to ``(node, component)``; the component is its smallest node.

    The smallest node of a component has no row of its own.  Links of a node
    to itself and links with a null end say nothing and are ignored.
    """
    edges = cut(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = cut(_small_star(_large_star(edges)))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()
