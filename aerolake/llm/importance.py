"""Importance resampling: documents drawn as if from the distribution of a target corpus.

Runs of words are counted in hashed buckets, over the documents and over the target texts;
a bucket's gain tells how much more frequent it is in the target. A document's weight is the
mean gain of its runs, and Gumbel noise turns the highest scores into a random draw.

Runs are hashed without being cut out: one scan stores the running CRC after every word, and
the CRC of any run follows from those at its two ends. A CRC is linear over GF(2), so what
stands before a run cancels once it is shifted by the length of the run.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import staged, text_key
from aerolake.operators.paging import global_rank

#: Lower-cases A-Z, keeps a-z, 0-9 and all bytes of non-ASCII characters, and blanks every other byte.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
SCORED = "doc_id long, text_key long, n_words long, n_features long, weight long, score long"


@cache
def _shift_tables(power: int) -> np.ndarray:
    """What 2**power zero bytes do to a CRC, for each value of each of its four bytes."""
    values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    if power:
        return _shift_once(_shift_once(values, power - 1), power - 1)
    return np.array([[crc32(b"\0", int(v)) ^ crc32(b"\0") for v in row] for row in values], np.uint32)


def _shift_once(crcs: np.ndarray, power: int) -> np.ndarray:
    a, b, c, d = _shift_tables(power)
    return a[crcs & 255] ^ b[crcs >> 8 & 255] ^ c[crcs >> 16 & 255] ^ d[crcs >> 24]


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs moved past ``lengths`` further bytes, without what those bytes add themselves."""
    crcs = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero(lengths >> power & 1)
        crcs[some] = _shift_once(crcs[some], power)
    return crcs


def run_hashes(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of 1 to ``longest`` words, the text it is from, and the words per text."""
    words = [t.translate(WORD_BYTES).split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = [w for own in words for w in own]
    lengths = np.fromiter(map(len, flat), np.int64, len(flat))
    # All words in a row, each behind one space: the running CRC after each word, and before it.
    after = np.fromiter(accumulate(flat, lambda crc, w: crc32(w, crc32(b" ", crc)), initial=0), np.uint32, len(flat) + 1)
    before = _shift_once(after[:-1], 0) ^ np.uint32(crc32(b" "))
    ends = np.cumsum(lengths + 1)
    text_of = np.repeat(np.arange(len(texts)), counts)
    hashed, owners = [], []
    for extra in range(min(longest, len(flat))):
        first = np.flatnonzero(text_of[: len(flat) - extra] == text_of[extra:])
        last = first + extra
        hashed.append(after[1:][last] ^ shifted(before[first], ends[last] - ends[first] + lengths[first]))
        owners.append(text_of[first])
    none = np.zeros(0, np.int64)
    return np.concatenate([none.astype(np.uint32), *hashed]), np.concatenate([none, *owners]), counts


def _portions(batches: Iterator[pa.RecordBatch], size: int = 2_000_000) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Texts and their rows, a few million bytes at a time; a longer text comes alone."""
    for batch in batches:
        texts, start, held = batch["text"].cast(pa.binary()), 0, 0
        lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        for i, n in enumerate(lengths):
            held += n
            if held > size or i + 1 == len(lengths):
                yield [t or b"" for t in texts[start : i + 1].to_pylist()], batch.slice(start, i + 1 - start)
                start, held = i + 1, 0


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """(bucket, n): runs of words of all texts by hashed bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for own, _ in _portions(batches):
            total += np.bincount(run_hashes(own, longest)[0] % buckets, minlength=buckets)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's frequency in the target and in the documents."""
    n = np.zeros((2, buckets), np.int64)
    for row, texts in enumerate((docs, target)):
        for bucket, count in bucket_counts(texts, buckets, longest).collect():  # at most one row per bucket
            n[row, bucket] = count
    own, wanted = n.sum(axis=1).tolist()
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (own + buckets) / ((s + 1) * (wanted + buckets)))) for s, t in n.T.tolist()], np.int64
    )


def noise(key: object, seed: int) -> int:
    """Thousandths of a standard Gumbel value, drawn from a hash of the key."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """(doc_id, text_key, n_words, n_features, weight, score, rank) for every document.

    ``percent`` of the documents with at least ``min_words`` words are drawn: those with the
    highest scores, ranked from 1, ties to the smaller ``doc_id``; the others have no rank. Words are
    runs of letters and digits, A-Z lower-cased; a null text has none and weighs 0. Rows without a
    ``doc_id`` draw their noise from their text. ``text_key`` finds a row's text again.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target, buckets, longest))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, rows in _portions(batches):
            hashed, owners, words = run_hashes(texts, longest)
            features = np.bincount(owners, minlength=len(texts))
            gained = np.bincount(owners, weights=gains.value[hashed % buckets], minlength=len(texts)).astype(np.int64)
            weight = gained // np.maximum(features, 1)
            ids, keys = rows["doc_id"].to_pylist(), rows["text_key"].to_pylist()
            luck = np.fromiter((noise(k if i is None else i, seed) for i, k in zip(ids, keys)), np.int64, len(ids))
            columns = [words, features, weight, weight + luck]
            yield pa.record_batch([rows["doc_id"], rows["text_key"], *map(pa.array, columns)], names=[c.split()[0] for c in SCORED.split(", ")])

    read = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"), "text")
    scored = staged(read.mapInArrow(rate, SCORED), "importance-scores")
    able = F.col("n_words") >= min_words
    drawn = percent * scored.filter(able).count() // 100
    ranked = global_rank(scored.filter(able), [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("text_key")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~able).withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """The drawn rows of ``docs``, all their columns, without an order."""
    drawn = resampled.filter("rank IS NOT NULL").select("doc_id", "text_key").distinct()
    return docs.alias("d").join(
        drawn.alias("x"), F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (text_key(F.col("d.text")) == F.col("x.text_key")), "left_semi"
    )
