"""Exact top-k by inner product over a bit-sliced index.

Rows are grouped in blocks. A block stores each quantised attribute as bit slices: one
bitmap over the block's rows per binary digit. A query's scores for the whole block come from adding
slices with bitmap arithmetic; the best rows are then picked from the most significant slice
of the sum downward, and only rows on the boundary are settled one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.text import staged

Planes = list[np.ndarray]


def quantised(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, attributes) with each component x as floor(scale * x), unusable vectors left out."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(v))
    return vectors.filter(F.col("vec_id").isNotNull() & x.isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("attributes")
    )


def _add(columns: list[Planes]) -> Planes:
    """Sums bitmaps by weight: columns[w] holds those that count 2**w. Three become a sum and a carry."""
    total = []
    for weight, planes in enumerate(columns):
        while len(planes) > 1:
            a, b = planes.pop(), planes.pop()
            half, both = a ^ b, a & b
            if planes:
                c = planes.pop()
                both |= half & c
                half ^= c
            if weight + 1 == len(columns):
                columns.append([])
            columns[weight + 1].append(both)
            planes.insert(0, half)
        total.append(planes[0] if planes else None)
    return total


class BitSlicedBlock:
    """Rows sorted by id, so that the first of equal scores is the smaller id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.low = self.rows.min(axis=0)
        digits = [int(d).bit_length() for d in self.rows.max(axis=0) - self.low]
        self.every = self._bitmap(np.ones(len(ids), bool))
        shifted = self.rows - self.low
        self.slices = [[self._bitmap(shifted[:, d] >> b & 1) for b in range(n)] for d, n in enumerate(digits)]
        self.inverse = [[s ^ self.every for s in planes] for planes in self.slices]

    @staticmethod
    def _bitmap(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(bool), bitorder="little")
        return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)

    def _members(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def top(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of the k best rows; ties go to the smaller id."""
        columns: list[Planes] = [[]]
        for q, slices, inverse in zip(query.tolist(), self.slices, self.inverse, strict=True):
            # A negative factor adds the complement, which ranks rows alike.
            for shift in range(abs(q).bit_length()):
                if abs(q) >> shift & 1:
                    for digit, plane in enumerate(slices if q > 0 else inverse):
                        while len(columns) <= shift + digit:
                            columns.append([])
                        columns[shift + digit].append(plane)
        sure, open_rows = np.zeros_like(self.every), self.every
        for plane in reversed(_add(columns)):
            if plane is None:
                continue
            ahead = open_rows & plane
            if int(np.bitwise_count(sure | ahead).sum()) <= k:
                sure, open_rows = sure | ahead, open_rows & ~plane
            else:
                open_rows = ahead
        chosen = self._members(sure)
        return np.concatenate([chosen, self._members(open_rows)[: k - len(chosen)]])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, block_rows: int = 65_536, query_rows: int = 512) -> DataFrame:
    """The k highest integer inner products of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` marks the queries among the vectors; their own id is no candidate. Rows
    without an id, and null vectors or ones with null or non-finite components, take no
    part; a shorter vector counts as filled up with zeros. Repeated candidates count each,
    a repeated query is answered once. Queries meet the index in blocks, and each block
    returns its k best.
    """
    index = staged(quantised(vectors, scale), "vector-index")
    count, width = index.agg(F.count(F.lit(1)), F.max(F.size("attributes"))).first()
    blocks = max(1, -(-count // block_rows))
    rows = index.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)))
    asked = index.filter(is_query).dropDuplicates(["vec_id"])
    groups = max(1, -(-asked.count() // query_rows))
    asked = asked.withColumn("asks", F.pmod(F.xxhash64("vec_id"), F.lit(groups)))

    def filled(lists: pd.Series) -> np.ndarray:
        out = np.zeros((len(lists), width), np.int64)
        for i, x in enumerate(lists):
            out[i, : len(x)] = x
        return out

    def answer(key: tuple, queries: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(part):
            block = BitSlicedBlock(part["vec_id"].to_numpy(), filled(part["attributes"]))
            for query_id, query in zip(queries["vec_id"], filled(queries["attributes"]), strict=True):
                best = block.top(query, k + int(np.count_nonzero(block.ids == query_id)))
                best = best[block.ids[best] != query_id]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": block.ids[best], "score": block.rows[best] @ query}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    all_groups = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    best = (
        asked.withColumn("block", everywhere).groupBy("block", "asks")
        .cogroup(rows.withColumn("asks", all_groups).groupBy("block", "asks"))
        .applyInPandas(answer, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
