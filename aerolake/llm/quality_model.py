"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector; its word vector is the sum of its
neighbours' index vectors over the whole corpus. A document is the mean of its words'
vectors, scored by a two-layer network whose probabilities are calibrated by a temperature.
Words are hashed to a fixed number of slots, so the vectors have the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import staged

SLOTS, WIDTH, ONES, REACH = 1 << 15, 64, 6, 2
RANGES = 64
TOKENS = regex.compile(r"\w+|[^\w\s]+").findall


def index_vectors() -> np.ndarray:
    """A few +1 and -1 per slot, the same in every task."""
    random = np.random.default_rng(7)
    vectors = np.zeros((SLOTS, WIDTH), np.int16)
    places = random.permuted(np.tile(np.arange(WIDTH), (SLOTS, 1)), axis=1)[:, :ONES]
    np.put_along_axis(vectors, places, np.tile([1, -1], ONES // 2).astype(np.int16)[None, :], axis=1)
    return vectors


class Slots:
    """Word slots of texts, remembering those of frequent words."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def of(self, text: str) -> np.ndarray:
        words = TOKENS(text)
        if len(self.known) > 500_000:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = crc32(word.encode("utf-8", "replace")) % SLOTS
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def _pieces(slots: np.ndarray, size: int = 100_000) -> Iterator[np.ndarray]:
    for start in range(0, len(slots), size):
        yield slots[start : start + size]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors from the neighbours of every word in every text: SLOTS x WIDTH numbers."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, slots = index_vectors(), Slots()
        sums = np.zeros((SLOTS, WIDTH), np.int64)
        for batch in batches:
            for text in batch["text"]:
                for words in _pieces(slots.of(text.as_py() or "")):
                    own = index[words]
                    near = np.zeros_like(own)
                    for step in range(1, REACH + 1):
                        near[step:] += own[:-step]
                        near[:-step] += own[step:]
                    order = np.argsort(words, kind="stable")
                    first = np.flatnonzero(np.diff(words[order], prepend=-1))
                    sums[words[order[first]]] += np.add.reduceat(near[order], first, axis=0, dtype=np.int32)
        for i, part in enumerate(np.split(sums, RANGES)):
            low = np.int32 if np.abs(part).max() < 2**31 else np.int64
            yield pa.record_batch({"slots": [i], "bits": [low(0).itemsize], "sums": [part.astype(low).tobytes()]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(s, f"<i{b}").astype(np.int64) for s, b in zip(rows["sums"].to_pylist(), rows["bits"].to_pylist())
        )
        return pa.table({"slots": rows["slots"][:1], "sums": [total.astype(np.float32).tobytes()]})

    parts = docs.select("text").mapInArrow(neighbours, "slots long, bits long, sums binary")
    rows = parts.groupBy("slots").applyInArrow(add, "slots long, sums binary").collect()
    vectors = np.zeros((RANGES, SLOTS // RANGES * WIDTH), np.float32)
    for row in rows:
        vectors[row["slots"]] = np.frombuffer(row["sums"], np.float32)
    vectors = vectors.reshape(SLOTS, WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, vector) per document: the mean of its words' vectors; zeros without words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots()
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = slots.of(text.as_py() or "")
                total = sum((shared.value[w].sum(axis=0, dtype=np.float64) for w in _pieces(words)), np.zeros(WIDTH))
                out.append((total / max(len(words), 1)).astype(np.float32).tobytes())
            yield pa.record_batch({"doc_id": batch["doc_id"], "vector": pa.array(out, pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pool, "doc_id long, vector binary")


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 3) -> Callable[[np.ndarray], np.ndarray]:
    """A two-layer network, its temperature set on a fifth of the rows; returns the scorer."""
    if len(set(y.tolist())) < 2:
        constant = float(y[0]) if len(y) else 0.5
        return lambda rows: np.full(len(rows), constant)
    random = np.random.default_rng(seed)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x, order = (x - mean) / spread, random.permutation(len(x))
    held, fitted = order[: len(x) // 5], order[len(x) // 5 :]
    weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]

    def logits(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh(rows @ weights[0] + weights[1])
        return inner, inner @ weights[2] + weights[3]

    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(fitted), max(1, len(fitted) // 128)):
            inner, z = logits(x[rows])
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - inner**2)
            step += 1
            for i, slope in enumerate((x[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True))):
                first, second = moments[i]
                slope = slope + 1e-4 * weights[i]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                weights[i] -= 0.003 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    temperature = 1.0
    if len(held):
        z = logits(x[held])[1]
        temperature = min(
            np.geomspace(0.25, 8, 60).tolist(), key=lambda t: np.logaddexp(0, np.where(y[held] > 0, -z, z) / t).mean()
        )
    return lambda rows: 1 / (1 + np.exp(-np.clip(logits((rows - mean) / spread)[1] / temperature, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """(doc_id, score) for every document, learnt from (doc_id, label) rows with labels 0 and 1.

    At most ``max_labelled`` labelled documents, chosen by a hash of their id, train the
    network; word vectors use all texts. A document labelled more than once counts by the
    majority. Null labels and ids teach nothing; without labels every score is 0.5.
    """
    vectors = staged(document_vectors(docs, word_vectors(docs)), "document-vectors")
    truth = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    rows = (
        vectors.join(truth, "doc_id").select("vector", "label", F.xxhash64("doc_id", "vector").alias("dice"))
        .orderBy("dice").limit(max_labelled).collect()
    )
    x = np.array([np.frombuffer(r["vector"], np.float32) for r in rows], np.float64).reshape(-1, WIDTH)
    network = train(x, np.array([r["label"] for r in rows], np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch["vector"].to_pylist()), np.float32).reshape(-1, WIDTH)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": network(x.astype(np.float64))})

    return vectors.mapInArrow(score, "doc_id long, score double")
