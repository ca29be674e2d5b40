"""Corpora as blocks of word numbers, and corpus-wide totals by key.

A block holds the documents of one task, a few million characters at a time: its distinct
words once, as 64-bit hashes, and each text as numbers into them. Corpus-wide counts then travel per
block and distinct key, not per occurrence: a block asks for the totals of its keys, and
the answer lists them in the order asked, so a word that is everywhere costs one entry
per block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import staged, text_key

BLOCKS = "block long, doc_ids array<long>, text_keys array<long>, marks array<boolean>, ends binary, vocabulary binary, words binary, n_words long"
REQUESTS = "part long, block long, keys binary, amounts binary"
ANSWERS = "part long, block long, totals binary"


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(","))])


def table(rows: list[tuple], ddl: str) -> pa.Table:
    schema = arrow_schema(ddl)
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


class Block:
    """One row of a block table. Texts are slices of ``words`` between ``ends``."""

    def __init__(self, row: dict) -> None:
        self.block = row["block"]
        self.doc_ids, self.text_keys, self.marks = row["doc_ids"], row["text_keys"], np.array(row["marks"], bool)
        self.ends = np.frombuffer(row["ends"], np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self.words = np.frombuffer(zstandard.decompress(row["words"]), np.int32)


def token_blocks(docs: DataFrame, mark: str = "false", block_bytes: int = 4_000_000) -> DataFrame:
    """The block table of all texts. Words are longest runs without ASCII white space, A-Z
    lower-cased; a null text has none. ``mark`` is an SQL condition kept per document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        numbers: defaultdict = defaultdict(count().__next__)
        size, block_ids = 0, count(TaskContext.get().partitionId() << 16)

        def block() -> pa.RecordBatch:
            ids, keys, marks, words = zip(*held)
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            joined = np.concatenate(words)
            row = (next(block_ids), ids, keys, marks, np.cumsum([len(w) for w in words]).tobytes(), hashes.tobytes(), zstandard.compress(joined.tobytes()), len(joined))
            return table([row], BLOCKS).to_batches()[0]

        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for doc_id, key, marked, text in zip(batch["doc_id"].to_pylist(), batch["key"].to_pylist(), batch["mark"].to_pylist(), texts, strict=True):
                text = text.as_py() or b""
                words = text.lower().split()
                held.append((doc_id, key, bool(marked), np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))))
                size += len(text) + 16  # so that a block has under 2**18 documents
                if size > block_bytes:
                    yield block()
                    held, size, numbers = [], 0, defaultdict(count().__next__)
        if held:
            yield block()

    read = docs.select(F.col("doc_id").cast("long"), "text", text_key(F.col("text")).alias("key"), F.expr(mark).alias("mark"))
    return staged(read.mapInArrow(encode, BLOCKS), "token-blocks")


def per_block(blocks: DataFrame, function: Callable[[Block], pa.Table], ddl: str) -> DataFrame:
    """``function`` of every block, one block in memory at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from function(Block(batch.slice(i, 1).to_pylist()[0])).to_batches()

    return blocks.mapInArrow(run, ddl)


def ask(block: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> pa.Table:
    """Request rows for distinct keys, dealt to ``parts`` by key."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return table(
        [
            (p, block, keys[order[a:b]].tobytes(), amounts[order[a:b]].tobytes())
            for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
            if b > a
        ],
        REQUESTS,
    )


def answered(keys: np.ndarray, answers: pa.Table, kind: type, width: int = 1) -> np.ndarray:
    """The totals of the keys that a block asked for, in the order of the keys; whole numbers as 64-bit."""
    totals = np.zeros((len(keys), width), np.int64 if np.issubdtype(kind, np.integer) else kind)
    rows = {r["part"]: r["totals"] for r in answers.select(["part", "totals"]).to_pylist()}
    if rows:
        part = (keys % np.uint64(answers["parts"][0].as_py())).astype(np.int64)
        asked = width * np.bincount(part)
        sent = [np.frombuffer(rows[p], f"{np.dtype(kind).kind}{len(rows[p]) // asked[p]}") for p in sorted(rows)]
        totals[np.argsort(part, kind="stable")] = np.concatenate(sent).reshape(-1, width)
    return totals[:, 0] if width == 1 else totals


def part_count(blocks: DataFrame, keys_per_part: int = 1_000_000) -> int:
    return max(24, (blocks.agg(F.sum("n_words")).first()[0] or 0) // keys_per_part)


def key_totals(requests: DataFrame, parts: int, kind: type, width: int = 1, histogram: int = 0) -> DataFrame:
    """Sums the amounts of equal keys over all blocks and answers each block.

    ``width`` amounts of ``kind`` belong to each key. Totals of whole numbers are sent as 32-bit
    numbers, or as 64-bit ones in parts where a total needs that. With a ``histogram``, rows without a block tell for
    each part how many keys have a total of 0, 1, ... up to that number, then the sum of all totals
    and the number of keys that have any.
    """

    def add(rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]
        amounts = np.concatenate([np.frombuffer(a, kind) for a in rows["amounts"].to_pylist()]).reshape(-1, width)
        distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.stack([np.bincount(where, weights=a, minlength=len(distinct)) for a in amounts.T], axis=1)
        if np.issubdtype(kind, np.integer):
            sums = sums.astype(np.int32 if sums.max(initial=0) < 2**31 else np.int64)
        answers = np.split(sums[where], np.cumsum([len(k) for k in keys])[:-1])
        out = [(p, b, t.tobytes()) for p, b, t in zip(rows["part"].to_pylist(), rows["block"].to_pylist(), answers)]
        if histogram:
            low = np.bincount(sums[sums <= histogram].astype(np.int64), minlength=histogram + 1)
            out.append((out[0][0], None, np.array([*low, sums.sum(), (sums > 0).sum()], np.int64).tobytes()))
        return table(out, ANSWERS)

    return requests.groupBy("part").applyInArrow(add, ANSWERS).withColumn("parts", F.lit(parts).cast("long"))
