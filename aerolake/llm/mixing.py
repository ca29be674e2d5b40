"""Mixing sources to target weights, in exact block quotas.

Each source's documents are put in a keyed random order and cut into blocks of about
``block_words`` words. A splitting tree deals every source's exact number of blocks to the
output shards: at each node the left half gets a multivariate hypergeometric draw, so every
shard is a fair sample of the mix. Shards then take disjoint blocks in permuted order, and
each shard's documents are ordered at random.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.text import staged, text_key, word_count

#: A prime above any number of blocks of one source, so that multiplying permutes them.
STRIDE = 2_147_483_647
LEVELS = 10


def targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, cap: float) -> DataFrame:
    """Words to take per source, from rows of (source, source_size).

    Sources in code-point order, null last, get the weights in turn and share
    ``total_share`` times all words; none gets over ``cap`` times its size, and what is
    above is shared again among the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = staged(numbered.withColumn("weight", weight), "mix-sources")
    most, level = cap * F.col("source_size"), 0.0
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = F.col("weight") * level >= most
        fixed, free = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (fixed or 0.0)) / free if free else level
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(F.col("weight") * level, most))
        level = higher


def _split(seed: int, levels: int):
    """Deals a node's block quotas to the leaves below it, ``levels`` halvings down."""

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source_no")
        numbers, out = rows["source_no"].to_numpy(), []
        nodes = [(int(rows["first"].iloc[0]), int(rows["shards"].iloc[0]), rows["quota"].to_numpy())]
        for _ in range(levels):
            below = []
            for first, shards, quota in nodes:
                if shards == 1:
                    below.append((first, shards, quota))
                    continue
                half = shards // 2
                random = np.random.default_rng([seed, first, shards])
                left = random.multivariate_hypergeometric(quota, int(quota.sum()) * half // shards, method="marginals")
                below += [(first, half, left), (first + half, shards - half, quota - left)]
            nodes = below
        for first, shards, quota in nodes:
            some = quota > 0
            out.append(pd.DataFrame({"first": first, "shards": shards, "source_no": numbers[some], "quota": quota[some]}))
        return pd.concat(out)

    return split


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source_no, quota) rows to (shard, source_no, quota) rows, through the splitting tree."""
    nodes = quotas.select(F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("shards"), "source_no", "quota")
    for _ in range(0, max(1, math.ceil(math.log2(shards))), LEVELS):
        nodes = nodes.groupBy("first").applyInPandas(_split(seed, LEVELS), nodes.schema)
    return nodes.select(F.col("first").alias("shard"), "source_no", "quota")


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    cap: float = 2.0,
    block_words: int = 65_536,
    shard_blocks: int = 16,
    seed: int = 17,
    whole: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The plan per document, and its draws.

    The first frame has one row per input row: ``doc_id``, ``text_key``, ``source_no``,
    ``start`` (words of its source before it), ``size``, ``source_size`` and ``target``.
    The second has one row per time a document is taken: the same keys, ``words`` (fewer
    than its size only for the last document of a source), ``shard`` and ``place``, a
    random order within the shard. With ``whole``, that last document is taken whole or left out,
    whichever comes nearer to the target. A null source is a source of its own; texts without
    words are never drawn. The same input and seed give the same mix.
    """
    sized = staged(
        docs.select(
            "doc_id", "source", text_key(F.col("text")).alias("text_key"),
            F.coalesce(word_count(F.col("text")), F.lit(0)).cast("long").alias("size"),
        ).withColumn("dice", F.xxhash64(F.lit(seed), "doc_id", "text_key")),
        "mix-sizes",
    )
    sources = staged(
        targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, cap), "mix-targets"
    )
    # Running word counts in two steps: totals of small random buckets, then within a bucket.
    bucket = F.pmod(F.col("dice"), F.ceil((F.col("source_size") + 1) / (16 * block_words))).alias("bucket")
    known = (
        sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("d.doc_id", "d.text_key", "d.size", "d.dice", "s.source_no", "s.source_size", "s.target", bucket)
    )
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = known.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")).select(
        "source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("source_no", "bucket").orderBy("dice", "doc_id", "text_key")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    plan = staged(
        known.withColumn("inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(before, ["source_no", "bucket"])
        .select("doc_id", "text_key", "source_no", (F.col("before") + F.col("inner")).alias("start"), "size", "source_size", "target"),
        "mix-plan",
    )
    return plan, _draws(plan, sources, cap, block_words, shard_blocks, seed, whole)


def _draws(plan: DataFrame, sources: DataFrame, cap: float, block_words: int, shard_blocks: int, seed: int, whole: bool) -> DataFrame:
    wanted = F.round("target").cast("long")
    quotas = sources.select("source_no", F.ceil(wanted / block_words).alias("quota")).filter("quota > 0")
    blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    dealt = deal_blocks(quotas, max(1, blocks // shard_blocks), seed)
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = dealt.withColumn("from", F.coalesce(F.sum("quota").over(earlier), F.lit(0))).select(
        "source_no", "shard", F.explode(F.sequence(F.col("from"), F.col("from") + F.col("quota") - 1)).alias("position")
    )
    # A source is read over and over until its target is met; a document belongs to the block it starts in.
    passes = F.transform(F.sequence(F.lit(0), F.lit(math.ceil(cap) - 1)), lambda i: F.col("start") + i * F.col("source_size"))
    count = F.ceil(wanted / block_words)
    drawn = (
        plan.filter("size > 0").withColumn("at", F.explode(passes)).filter(F.col("at") < wanted)
        .withColumn("position", F.pmod(F.floor(F.col("at") / block_words) * STRIDE + seed, count))
        .withColumn("words", F.least(F.col("size"), wanted - F.col("at")))
    )
    if whole:
        drawn = drawn.filter(2 * F.col("words") >= F.col("size")).withColumn("words", F.col("size"))
    return drawn.join(places, ["source_no", "position"]).select(
        "doc_id", "text_key", "source_no", "start", "size", "words", "shard",
        F.xxhash64(F.lit(seed), "shard", "at", "source_no").alias("place"),
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: one row per draw, always a whole document, with its columns, ``shard`` and ``place``.

    Write it with ``repartition("shard").sortWithinPartitions("shard", "place")``. Options are
    those of ``plan_mix``.
    """
    _, draws = plan_mix(docs, whole=True, **options)
    keyed = docs.drop("shard", "place").withColumn("__key", text_key(F.col("text"))).dropDuplicates(["doc_id", "__key"])
    return keyed.alias("d").join(
        draws.alias("x"), F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.col("d.__key") == F.col("x.text_key"))
    ).select(*[F.col(f"d.`{c}`") for c in keyed.columns if c != "__key"], "x.shard", "x.place")
