"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.runtime import stage


def link_to_smallest(edges: DataFrame, path: str) -> DataFrame:
    """Links (a, b), a > b, with the connections of ``edges`` but closer to stars.

    The larger neighbours of every node, then its smaller ones, are linked to the smallest node
    among them.  A node with very many neighbours only ever contributes a minimum.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = stage(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")), f"{path}/larger")
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return stage(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), f"{path}/links")


def components(edges: DataFrame, path: str) -> DataFrame:
    """node and component (the smallest node connected to it) for every node of ``edges`` (a, b).

    Links are drawn to the smallest nodes until all that is left are stars around them, which
    takes few rounds.  Rounds are written below ``path``.
    """
    links, turn = edges.where("a != b").select("a", "b"), 0
    while True:
        links, turn = link_to_smallest(links, f"{path}/round-{turn}"), turn + 1
        centres = links.select(F.col("b").alias("node"), F.lit(0).alias("links")).distinct()
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("links")).unionByName(centres).groupBy("node")
        if ends.agg(F.sum("links").alias("up"), F.min("links").alias("low")).where("up > 1 or up = 1 and low = 0").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
