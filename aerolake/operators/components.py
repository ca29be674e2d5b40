"""Connected components of link tables, also with long chains and very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.sinks.tables import fingerprint, stage


def _under_smallest(pairs: DataFrame) -> DataFrame:
    """Each (a, b) with ``least``, the smallest node among a and all its b."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least.select("a", F.least("a", "least").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected (a, b) ``links``; the root is the smallest node of its component.

    Nodes are hung under ever smaller ones until every component is a star: first the larger
    neighbours of each node, then the node itself with its smaller ones. Minima are aggregated before they
    meet the links, and each round is written, so neither a long chain nor a node with many links
    makes a plan or a task grow.
    """
    ends = links.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a"))
    stars = stage(ends.filter("a <> b").select("a", "b").distinct(), "component-links")
    before, now = "", fingerprint(stars, "a", "b")
    while now != before:
        both = stars.union(stars.select("b", "a"))
        hung = _under_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _under_smallest(hung)
        flat = least.select("b", "least").union(least.select("a", "least")).toDF("a", "b")
        stars = stage(flat.filter("a <> b").distinct(), "component-links")
        before, now = now, fingerprint(stars, "a", "b")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.toDF("node", "root").union(roots)
