"""Packing token sequences without padding and without crossing documents.

Each document's token ids are cut into pieces whose lengths are powers of two: as many of
the longest as fit, then the binary digits of the rest. Every piece is a sequence of its
own, and sequences of equal length form a bucket that trains with batches of one shape.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family cut a text before merging bytes.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
#: Characters outside these (letters, digits, punctuation of European scripts) may be classed
#: differently by Python and by the tokenizer.
UNUSUAL = re.compile("[^\n\x20-~\xa1-\xb1\xb4-\xb8\xbb\xbf-\u024f\u0370-\u052f\u2010-\u2027\u20ac]").search
#: A piece is merged as a whole.
PIECE = r"[\s\S]+"
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


class Encoder:
    """Token ids as little-endian 32-bit integers.

    Texts are cut as the tokenizer does, and the ids of every cut are remembered. Texts with
    unusual characters or added tokens go through the tokenizer whole.
    """

    def __init__(self, path: str, end: int, remember: int = 700_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        self.added = [t["content"] for t in content.get("added_tokens", [])]
        # The vocabulary writes bytes as printable characters: those that are printable stand for themselves.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        written = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
        ranks = {bytes(map(written.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in self.added}
        self.merge = tiktoken.Encoding("pieces", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.pieces = re.compile(PRETOKENS).findall
        self.known: dict[str, bytes] = {}
        self.end = end.to_bytes(4, "little")
        self.remember = remember

    def encode(self, text: str) -> bytes:
        if UNUSUAL(text) or any(t in text for t in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() + self.end
        pieces = self.pieces(text)
        if len(self.known) > self.remember:
            self.known.clear()
        for piece in set(pieces).difference(self.known):
            self.known[piece] = array("I", self.merge(piece)).tobytes()
        return b"".join(map(self.known.__getitem__, pieces)) + self.end


@cache
def encoder(path: str, end: int) -> Encoder:
    """One encoder per Python worker, which serves many tasks."""
    return Encoder(path, end)


def binary_cuts(tokens: int, longest: int) -> list[int]:
    """Piece lengths of a document: whole ``longest`` ones, then the rest's binary digits."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end: int = 1) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` and ``length`` in its document's ids, the
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``longest`` is a power of two. Every document ends with the id ``end``; a null text is
    an empty one, so each row gives at least that token. Only ``doc_id`` and ``text`` are read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path, end).encode
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids, start = encode(text.as_py() or ""), 0
                for length in binary_cuts(len(ids) // 4, longest):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4))
                    start += length
                held += len(ids)
                if held > 8_000_000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, SCHEMA)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(packed: DataFrame, path: str) -> None:
    """One folder per sequence length."""
    packed.write.partitionBy("length").parquet(path)
