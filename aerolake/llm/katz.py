"""A word-pair language model with Katz backoff, trained and evaluated over whole corpora.

Counts are discounted by Good-Turing; the mass this frees is handed to unseen successors in
proportion to their word probability, with a weight per history that makes
its probabilities add up to one exactly. Words never seen in training share one class. Counts and history sums lie in
tables partitioned by key; each block of documents looks up its distinct keys once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import discard, free_shuffles, staged
from aerolake.llm.token_blocks import REQUESTS, Block, answered, ask, key_totals, part_count, per_block, table, token_blocks

#: Counts above this are reliable and stay as they are.
RELIABLE = 5
END, START = np.uint64(1), np.uint64(2)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SCORES = "doc_id long, held_out long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to RELIABLE, from how many keys have each count.

    Where the counts of counts are too thin to give a factor between 0 and 1, half an
    occurrence is taken off instead.
    """
    factors = np.ones(RELIABLE + 2)
    top = (RELIABLE + 1) * seen[RELIABLE + 1] / max(seen[1], 1)
    for r in range(1, RELIABLE + 1):
        ratio = (r + 1) * seen[r + 1] / (r * seen[r]) if seen[r] else 0.0
        factor = (ratio - top) / (1 - top) if top < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


class Counted:
    """Totals of a corpus: how many keys have each low count, all occurrences, distinct keys."""

    def __init__(self, answers: DataFrame) -> None:
        seen = np.zeros(RELIABLE + 4, np.int64)
        for row in answers.filter("block is null").select("totals").toLocalIterator():
            seen += np.frombuffer(row["totals"], np.int64)
        self.tokens, self.distinct = int(seen[-2]), int(seen[-1])
        self.factors = discounts(seen)
        low = np.arange(RELIABLE + 2)
        self.freed = float((seen[: RELIABLE + 2] * low * (1 - self.factors)).sum())

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, RELIABLE + 1)]


class Sequence:
    """A block's tokens with the one before each; every text ends with an end token."""

    def __init__(self, block: Block) -> None:
        n = len(block.vocabulary)
        self.keys = np.append(block.vocabulary, [END, START])
        self.tokens = np.insert(block.words, block.ends, n)
        self.lengths = np.diff(block.ends, prepend=0) + 1
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.before = np.concatenate([[n + 1], self.tokens[:-1]]).astype(np.int64)
        self.before[self.firsts] = n + 1
        self.trained = np.repeat(block.marks, self.lengths)
        history = self.keys * FACTOR
        history ^= history >> np.uint64(29)
        pairs = (history[self.before] + self.keys[self.tokens]) * FACTOR
        self.pairs, self.pair = np.unique(pairs ^ (pairs >> np.uint64(32)), return_inverse=True)

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.tokens[self.trained], minlength=len(self.keys)).astype(np.int32)

    def pair_counts(self) -> np.ndarray:
        return np.bincount(self.pair[self.trained], minlength=len(self.pairs)).astype(np.int32)


class Words:
    """Word probabilities: discounted shares, and what is left for the class of unseen words."""

    def __init__(self, corpus: Counted, counts: np.ndarray) -> None:
        total = corpus.tokens if corpus.freed > 0 else corpus.tokens + 1
        self.unseen = (corpus.freed or 1.0) / total
        self.shares = np.where(counts > 0, corpus.discounted(counts) / total, self.unseen)


def log_probabilities(docs: DataFrame, training: str) -> DataFrame:
    """Scores all texts with a model of those that meet the SQL condition ``training``.

    One row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` of them, ``train_tokens``, ``base_score`` (log10 by add-one word frequencies)
    and ``score`` (log10 by the model). A null text is an empty one. Without any training
    text every token is certain and scores 0.
    """
    # Large blocks: each lists its distinct pairs once.
    blocks = token_blocks(docs, mark=training, block_bytes=8_000_000)
    parts = part_count(blocks)

    def total(amounts: str, keys: str) -> DataFrame:
        def request(block: Block) -> pa.Table:
            s = Sequence(block)
            return ask(block.block, getattr(s, keys), getattr(s, amounts)(), parts)

        counts = staged(key_totals(per_block(blocks, request, REQUESTS), parts, np.int32, histogram=RELIABLE + 1), "token-counts")
        free_shuffles(docs.sparkSession)
        return counts

    words, pairs = total("word_counts", "keys"), total("pair_counts", "pairs")
    word_corpus, pair_corpus = Counted(words), Counted(pairs)
    known = words.withColumn("what", F.lit(0).cast("long")).union(pairs.withColumn("what", F.lit(1).cast("long"))).filter("block is not null")

    def looked_up(rows: pa.Table, answers: pa.Table) -> tuple[Block, Sequence, np.ndarray, np.ndarray]:
        block = Block(rows.to_pylist()[0])
        s = Sequence(block)
        what = answers["what"].to_numpy()
        counts = answered(s.keys, answers.filter(pa.array(what == 0)), np.int32)
        return block, s, counts, answered(s.pairs, answers.filter(pa.array(what == 1)), np.int32)

    def histories(rows: pa.Table, answers: pa.Table) -> pa.Table:
        # Every block adds its share of each pair, so that a pair counts once over all blocks.
        block, s, counts, pair_counts = looked_up(rows, answers)
        own, before = s.pair[s.trained], s.before[s.trained]
        all_of = pair_counts[own]
        kept = pair_corpus.discounted(all_of) / all_of
        covered = Words(word_corpus, counts).shares[s.tokens[s.trained]] / all_of
        sums = np.stack([np.bincount(before, weights=x, minlength=len(s.keys)) for x in (kept, covered)], axis=1)
        return ask(block.block, s.keys, sums, parts)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, s, counts, pair_counts = looked_up(rows, answers)
        kept, covered = answered(s.keys, answers.filter(pa.array(answers["what"].to_numpy() == 2)), np.float64, 2).T
        single = Words(word_corpus, counts)
        times = counts.astype(np.float64)  # as a history: every word has a successor, every text a start
        times[-1] = counts[-2]
        spare = times - kept
        whole = np.where(spare > 1e-9 * np.maximum(times, 1), times, times + 1)
        backoff = np.where(times > 0, (whole - kept) / whole / np.maximum(1 - covered, single.unseen), 1.0)
        seen = pair_counts[s.pair]
        chance = np.where(
            seen > 0, pair_corpus.discounted(seen) / whole[s.before], backoff[s.before] * single.shares[s.tokens]
        )
        count = counts[s.tokens]
        base = np.log10((count + 1) / (word_corpus.tokens + word_corpus.distinct + 1))
        each = [np.add.reduceat(x, s.firsts).tolist() for x in ((count > 0).astype(np.int64), base, np.log10(chance))]
        return table(
            [
                (doc_id, int(not mark), n, k, word_corpus.tokens, b, p)
                for doc_id, mark, n, k, b, p in zip(block.doc_ids, block.marks, s.lengths.tolist(), *each)
            ],
            SCORES,
        )

    # Each step is written, so that the shuffle files behind it are gone before the next one needs the disk.
    asked = staged(blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(histories, REQUESTS), "history-requests")
    free_shuffles(docs.sparkSession)
    sums = staged(key_totals(asked, parts, np.float64, width=2), "history-sums")
    discard(asked)
    free_shuffles(docs.sparkSession)
    everything = known.union(sums.withColumn("what", F.lit(2).cast("long")))
    scored = blocks.groupBy("block").cogroup(everything.groupBy("block")).applyInArrow(score, SCORES)
    return scored.withColumn("held_out", F.col("held_out") == 1)
