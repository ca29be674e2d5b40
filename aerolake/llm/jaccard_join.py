"""Exact Jaccard join of documents on their word shingles, over groups of similar documents.

1. Of every set, the two fifths with the smallest hashes are counted over all documents. Similar
   sets share many of these, so a document with too few that occur elsewhere has no
   partner and is settled here. Equal sets become one node.
2. Similar nodes are partitioned into groups: nodes with the same smallest shared shingle are
   compared in small chunks, and what is linked goes on with one leader per component.
3. A token-group matrix stores the union of tokens per group. A node's overlap with a group is
   bounded by the matrix: without a common token among its rarest ones, or with too few tokens
   that anybody shares, the node cannot reach the threshold with any member. Only qualifying groups are opened and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import components
from aerolake.llm.text import discard, staged, text_key
from aerolake.llm.token_blocks import REQUESTS, Block, answered, ask, key_totals, part_count, per_block, table, token_blocks

SEEDS = 3
CHUNK = 256
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SETS = "doc_id long, text_key long, place long, n_shingles long, print binary, tokens binary"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all documents of a block, sorted within each, and their ends."""
    hashes = _mix(block.vocabulary)[block.words]
    n = np.diff(block.ends, prepend=0)
    rolled = np.zeros(len(hashes), np.uint64)
    for _ in range(width):  # a text shorter than a shingle keeps its whole sequence
        rolled = rolled * FACTOR
        rolled[: len(hashes)] += hashes
        hashes = hashes[1:]
    owner = np.repeat(np.arange(len(n)), n)
    left = np.repeat(block.ends, n) - np.arange(len(rolled))
    whole = left >= width
    tokens, owner = _mix(rolled[whole]), owner[whole]
    for i in np.flatnonzero((n > 0) & (n < width)):
        words = _mix(block.vocabulary)[block.words[block.starts[i] : block.ends[i]]]
        alone = np.uint64(len(words))
        for w in words:
            alone = _mix(np.array([alone]) * FACTOR + w)[0]
        tokens, owner = np.append(tokens, alone), np.append(owner, i)
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return tokens[new], np.searchsorted(owner[new], np.arange(len(n)), side="right")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets reach the threshold with each other, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = uses[column] > 1
    column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
    both = np.zeros((len(sets), len(sets)))
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        both += has @ has.T
    near = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(near, True)
    return near


def _sample(tokens: np.ndarray, ends: np.ndarray, percent: int) -> np.ndarray:
    """Marks the smallest tokens of each sorted set: twice the share in which partners may differ, and one more."""
    sizes = np.diff(ends, prepend=0)
    place = np.arange(len(tokens)) - np.repeat(ends - sizes, sizes)
    return place <= np.repeat(-(-2 * (100 - percent) * sizes // 100), sizes)


def _sets(blocks: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document; ``tokens`` only where it may have a partner."""
    parts = part_count(blocks, 2_000_000)

    def request(block: Block) -> pa.Table:
        tokens, ends = shingle_sets(block, width)
        keys, counts = np.unique(tokens[_sample(tokens, ends, percent)], return_counts=True)
        return ask(block.block, keys, counts.astype(np.int32), parts)

    totals = key_totals(per_block(blocks, request, REQUESTS), parts, np.int32)

    def judge(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows.to_pylist()[0])
        tokens, ends = shingle_sets(block, width)
        sampled = _sample(tokens, ends, percent)
        keys, where = np.unique(tokens[sampled], return_inverse=True)
        shared = np.zeros(len(tokens) + 1, np.int64)
        shared[1:][sampled] = answered(keys, answers, np.int32)[where] > 1
        shared = np.cumsum(shared)
        out, start = [], 0
        for i, end in enumerate(ends.tolist()):
            own, n = tokens[start:end], end - start
            # Partners have at least ``percent`` of each other's size, and so this many sampled tokens in common.
            least = max(1, (100 - percent) * percent * n // 10_000)
            likely = n and shared[end] - shared[start] >= least
            found = (hashlib.blake2b(own.tobytes(), digest_size=16).digest(), own.tobytes()) if likely else (None, None)
            out.append((block.doc_ids[i], block.text_keys[i], (block.block << 18) + i, n, *found))
            start = end
        return table(out, SETS)

    return staged(blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(judge, SETS), "shingle-sets")


def _described(nodes: DataFrame, percent: int) -> DataFrame:
    """Nodes that may have a partner, with ``seeds``, their smallest shared tokens in several
    random orders, and ``rare``, those of their rarest tokens that others have too."""

    def listed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for node, n, tokens in zip(batch["node"].to_pylist(), batch["n"].to_pylist(), batch["tokens"].to_pylist()):
                own = np.frombuffer(tokens, np.int64)
                yield pa.record_batch({"node": np.full(len(own), node), "n": np.full(len(own), n), "token": own})

    entries = nodes.mapInArrow(listed, "node long, n long, token long")
    shared = entries.groupBy("token").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1")
    differ = F.col("n") - F.ceil(percent * F.col("n") / 100)
    # Two partners share one of their first tokens, rarest first; those that nobody shares come before all others.
    described = (
        entries.join(shared, "token").groupBy("node", "n")
        .agg(
            F.array(*[F.min(F.xxhash64("token", F.lit(s))) for s in range(SEEDS)]).alias("seeds"),
            F.sort_array(F.collect_list(F.struct("uses", "token"))).alias("common"),
        )
        .withColumn("first", (differ + 1 - F.col("n") + F.size("common")).cast("int")).filter("first > 0")
        .select("node", "seeds", F.size("common").alias("shared"), F.slice("common.token", F.lit(1), F.col("first")).alias("rare"))
    )
    return staged(nodes.join(described, "node"), "described-sets")


def _leaders(nodes: DataFrame, seed: int, percent: int) -> DataFrame:
    """(a, b) links from each node to the leader of its component within its chunk: the node
    with most links, which is also the likeliest to link with what other chunks hold."""

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        ids = rows["node"].to_pylist()
        near = linked([np.frombuffer(t, np.uint64) for t in rows["tokens"].to_pylist()], percent)
        root = np.arange(len(ids))
        while True:  # every node takes the smallest root among its neighbours
            lower = np.where(near, root[None, :], len(ids)).min(axis=1)
            if (lower == root).all():
                break
            root = lower
        order = np.lexsort((-near.sum(axis=1), root))
        leader = dict(zip(root[order[::-1]], order[::-1]))
        return table([(ids[i], ids[leader[r]]) for i, r in enumerate(root) if i != leader[r]], "a long, b long")

    keyed = nodes.withColumn("seed", F.get("seeds", F.lit(seed)))
    sizes = keyed.groupBy("seed").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    chunked = keyed.join(sizes, "seed").withColumn("chunk", F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / CHUNK)))
    return chunked.select("seed", "chunk", "node", "tokens").groupBy("seed", "chunk").applyInArrow(link, "a long, b long")


def _across(nodes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(a, b) links between groups that the token-group matrix lets open."""
    placed = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("root", "node"))
    entries = placed.select("node", "group", "n", "shared", F.posexplode("rare").alias("place", "token"))
    # All nodes list their tokens in the same order, so the first one that two nodes have in common leaves only those after it.
    entries = staged(entries.select("node", "group", "n", "token", (F.col("shared") - F.col("place")).alias("left")), "rare-tokens")
    # Members of one group that are equally large share an entry.
    matrix = entries.groupBy("token", F.col("group").alias("other"), F.col("n").alias("other_n")).agg(F.max("left").alias("other_left"))
    most = F.least("left", "other_left")
    queries = (
        entries.join(matrix, "token")
        .filter((F.col("group") != F.col("other")) & (100 * most >= percent * (F.col("n") + F.col("other_n") - most)))
        .select("node", "group", "other").distinct()
        .select("node", F.least("group", "other").alias("a"), F.greatest("group", "other").alias("b"), (F.col("group") < F.col("other")).alias("lower"))
    )
    queries = staged(queries, "open-groups")
    sizes = queries.groupBy("a", "b").agg(
        *[F.ceil(F.count(F.when(side, 1)) / (CHUNK // 2)).alias(name) for name, side in (("low", F.col("lower")), ("high", ~F.col("lower")))]
    )
    # Large groups meet in chunks: each node goes to one chunk of its side and all of the other.
    dice = F.xxhash64("node")
    zero = F.lit(0).cast("long")
    chunks = F.when(
        F.col("lower"), F.transform(F.sequence(zero, F.col("high") - 1), lambda i: F.pmod(dice, F.col("low")) * F.col("high") + i)
    ).otherwise(F.transform(F.sequence(zero, F.col("low") - 1), lambda i: i * F.col("high") + F.pmod(dice, F.col("high"))))
    opened = (
        queries.join(sizes.filter("low > 0 and high > 0"), ["a", "b"]).withColumn("chunk", F.explode(chunks))
        .join(nodes.select("node", "tokens"), "node")
    )

    def meet(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("a", "ascending"), ("b", "ascending"), ("chunk", "ascending")])
        keys = np.stack([rows[c].to_numpy() for c in ("a", "b", "chunk")], axis=1)
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        lower, tokens, found = rows["lower"].to_numpy(), rows["tokens"], []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            side = lower[start:end]
            if side.any() and not side.all():
                near = linked([np.frombuffer(t.as_py(), np.uint64) for t in tokens[start:end]], percent)
                if near[np.ix_(side, ~side)].any():
                    found.append((int(keys[start, 0]), int(keys[start, 1])))
        return table(found, "a long, b long")

    # Many pairs of groups are small, so about a thousand nodes are compared in one call.
    calls = F.pmod(F.xxhash64("a", "b", "chunk"), F.lit(max(1, queries.count() // 1000)))
    return opened.select("a", "b", "chunk", "lower", "tokens").groupBy(calls.alias("call")).applyInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by ``100 * intersection >= percent * union``.

    One row per input row: ``doc_id``, ``text_key``, ``n_shingles`` (distinct shingles),
    ``component_id``, the smallest ``doc_id`` of its component, and ``chosen``, true for one
    row of each component. A text of fewer words than
    ``width`` has its whole sequence as one shingle; a null or wordless text has none and is
    linked with nothing. Repeated rows are documents of their own; rows without a
    ``doc_id`` take part and name no component.
    """
    blocks = token_blocks(docs)
    full = _sets(blocks, width, percent)
    discard(blocks)
    sets = staged(full.drop("tokens"), "set-sizes")
    likely = sets.filter("print is not null")
    nodes = staged(
        full.filter("print is not null").groupBy("print").agg(
            F.min("place").alias("node"), F.first("n_shingles").alias("n"), F.first("tokens").alias("tokens")
        ),
        "distinct-sets",
    )
    discard(full)
    prints = staged(nodes.select("print", "node"), "set-prints")
    alike = _described(nodes, percent)
    discard(nodes)
    links, leaders = [], alike
    for seed in range(SEEDS):
        links.append(staged(_leaders(leaders, seed, percent), "group-links"))
        leaders = leaders.join(links[-1].select(F.col("a").alias("node")), "node", "left_anti")
    inner = links[0].union(links[1]).union(links[2])
    outer = staged(_across(alike, components(inner), percent), "group-links")
    roots = components(inner.union(outer))
    grouped = (
        likely.select("place", "doc_id", "print").join(prints, "print")
        .join(roots, "node", "left").select("place", "doc_id", F.coalesce("root", "node").alias("root"))
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")).alias("first")
    named = grouped.groupBy("root").agg(first)
    return sets.select("doc_id", "text_key", "place", "n_shingles").join(
        grouped.select("place", "root").join(named, "root"), "place", "left"
    ).select(
        "doc_id", "text_key", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("first.place") == F.col("place"), F.lit(True)).alias("chosen"),
    )


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """One document of each near-duplicate component, with all input columns.

    Rows that repeat both ``doc_id`` and ``text`` are kept once. Options are those of ``near_duplicates``.
    """
    chosen = staged(near_duplicates(docs, **options).filter("chosen").select("doc_id", "text_key").distinct(), "chosen-documents")
    single = docs.withColumn("__key", text_key(F.col("text"))).dropDuplicates(["doc_id", "__key"])
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.__key") == F.col("c.text_key"))
    return single.alias("d").join(chosen.alias("c"), same, "left_semi").drop("__key")
