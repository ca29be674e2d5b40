"""Connected components of a link table that may hold long chains and very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import staged


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected (a, b) links except the roots.

    The root is the smallest node of the component. Alternates two steps that hang nodes
    under smaller ones until every component is a star; minima are aggregated before they
    meet the links, so a node with many links is no bottleneck.
    """

    def under_smallest(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least.select("a", F.least("a", "least").alias("least")), "a")

    stars = staged(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = under_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = under_smallest(larger)
        stars = staged(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
            .union(smaller.select("a", F.col("least").alias("b"))).distinct(),
            "links",
        )
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
