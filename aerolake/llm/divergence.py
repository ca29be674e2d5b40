"""How the word use of each source differs from that of the other sources of its language.

Two passes over the texts. The first counts in how many documents each term stands, exactly,
and keeps the frequent ones. Those become minimal perfect hashes, in shards that
are broadcast; the second pass looks terms up there and increments one dense array of counts
per source. What the sources share is then compared a block of terms at a time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.perfect_hash import PerfectHash, hashes
from aerolake.llm.text import staged

#: Lower-cases A-Z, keeps a-z and all bytes of non-ASCII characters, and blanks every other byte.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
SCALE_DIGITS = 9


def _texts(docs: DataFrame) -> DataFrame:
    """Null texts, languages and sources are empty ones."""
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])


def frequent_terms(texts: DataFrame, min_docs: int, held: int = 500_000) -> DataFrame:
    """(lang, term, docs) of the terms that stand in at least ``min_docs`` documents of their language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: defaultdict[str, Counter] = defaultdict(Counter)

        def rows() -> pa.RecordBatch:
            return pa.record_batch({
                "lang": pa.array([lang for lang, terms in docs.items() for _ in terms], pa.string()),
                "term": pa.array([t for terms in docs.values() for t in terms], pa.binary()).cast(pa.string()),
                "docs": pa.array([n for terms in docs.values() for n in terms.values()], pa.int64()),
            })

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                docs[lang].update(set(text.as_py().translate(LETTERS).split()))
                if sum(map(len, docs.values())) > held:
                    yield rows()
                    docs.clear()
        yield rows()

    counted = texts.select("lang", "text").mapInArrow(count, "lang string, term string, docs long")
    return counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)


def count_terms(texts: DataFrame, kept: DataFrame, shard_terms: int, scan_terms: int, cells: int = 8_000_000) -> DataFrame:
    """(lang, source, term, n): how often each kept term occurs in each source.

    Terms are dealt to shards of about ``shard_terms``. A scan of the texts broadcasts the
    perfect hashes of at most ``scan_terms`` terms (or one shard), so memory stays bounded
    when the vocabulary grows; a larger vocabulary takes several scans.
    """
    spark = texts.sparkSession
    shards = 1 << max(0, -(-kept.count() // shard_terms) - 1).bit_length()
    dealt = staged(
        kept.groupBy("lang", F.xxhash64("term").bitwiseAND(F.lit(shards - 1)).alias("shard"))
        .agg(F.collect_list("term").alias("terms"), F.count(F.lit(1)).alias("size")),
        "term-shards",
    )
    scans: list[list[tuple]] = [[]]
    room = scan_terms
    for lang, shard, size in dealt.select("lang", "shard", "size").orderBy("lang", "shard").collect():
        if size > room and scans[-1]:
            scans.append([])
            room = scan_terms
        scans[-1].append((lang, shard))
        room -= size

    def scan(wanted: list[tuple]) -> DataFrame:
        chosen = dealt.rdd.filter(lambda r: (r["lang"], r["shard"]) in wanted)
        built = chosen.map(lambda r: ((r["lang"], r["shard"]), PerfectHash([t.encode() for t in r["terms"]])))
        tables = spark.sparkContext.broadcast(built.collectAsMap())

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: dict[tuple, np.ndarray] = {}

            def rows() -> Iterator[pa.RecordBatch]:
                for (lang, source, shard), n in counts.items():
                    slots = np.flatnonzero(n)
                    same = [pa.array([v] * len(slots), pa.string()) for v in (lang, source)]
                    terms = tables.value[lang, shard].keys.take(pa.array(slots)).cast(pa.string())
                    yield pa.record_batch([*same, terms, pa.array(n[slots])], names=["lang", "source", "term", "n"])

            for batch in batches:
                found: defaultdict[tuple, Counter] = defaultdict(Counter)
                for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
                    found[lang, source].update(text.as_py().translate(LETTERS).split())
                for (lang, source), terms in found.items():
                    keys, amounts = list(terms), np.fromiter(terms.values(), np.int64, len(terms))
                    hashed = hashes(keys)
                    shard_of = (hashed & np.uint64(shards - 1)).astype(np.int64)
                    for shard in np.unique(shard_of).tolist():
                        if (table := tables.value.get((lang, shard))) is None:
                            continue
                        own = np.flatnonzero(shard_of == shard)
                        slots = table.slots([keys[i] for i in own], hashed[own])
                        dense = counts.setdefault((lang, source, shard), np.zeros(len(table.keys), np.int64))
                        dense[slots[slots >= 0]] += amounts[own][slots >= 0]
                    if sum(map(len, counts.values())) > cells:
                        yield from rows()
                        counts.clear()
            yield from rows()

        languages = F.col("lang").isin(sorted({lang for lang, _ in wanted}))
        counted = texts.filter(languages).mapInArrow(count, "lang string, source string, term string, n long")
        return staged(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "term-counts")

    return reduce(DataFrame.union, map(scan, scans))


def share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * counts / totals), exact for totals below 9 * 10**17, digit by digit."""
    whole, rest = np.divmod(counts, totals)
    for _ in range(SCALE_DIGITS):
        digit, rest = np.divmod(rest * 10, totals)
        whole = whole * 10 + digit
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(top: int):
    """Compares all sources of a language over one block of terms."""

    def compare(head: pa.Table, counts: pa.Table) -> pa.Table:
        lang, sources, terms, kept = (head[c][0].as_py() for c in ("lang", "sources", "terms", "kept"))
        names, terms = [s["source"] for s in sources], sorted(terms or [], key=str.encode)
        totals = np.array([s["total"] for s in sources], np.int64) + 2 * kept
        row, column = {s: i for i, s in enumerate(names)}, {t: i for i, t in enumerate(terms)}
        n = np.zeros((len(names), len(terms)), np.int64)
        n[[row[s] for s in counts["source"].to_pylist()], [column[t] for t in counts["term"].to_pylist()]] = counts["n"].to_numpy()
        p = share(n + 2, totals[:, None])
        q = share(n.sum(axis=0) + 2, totals.sum() - 2 * kept * (len(names) - 1))
        out: list[tuple] = []
        for i, source in enumerate(names):
            apart = distance(p[i], p).sum(axis=1).tolist()
            out += [(lang, source, "pair", other, value) for other, value in zip(names, apart) if other != source]
            own = np.flatnonzero((n[i] > 0) & (p[i] > q))
            value = distance(p[i, own], q[own])
            out += [(lang, source, "term", terms[own[k]], int(value[k])) for k in np.argsort(-value, kind="stable")[:top]]
        kinds = [("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())]
        return pa.table([pa.array([r[k] for r in out], t) for k, (_, t) in enumerate(kinds)], schema=pa.schema(kinds))

    return compare


def source_divergence(
    docs: DataFrame, min_docs: int = 10, top: int = 10, block_terms: int = 256, shard_terms: int = 100_000, scan_terms: int = 1_000_000
) -> DataFrame:
    """(lang, source, part, item, value, rank) rows for each source of each language.

    Terms are runs of letters, A-Z lower-cased; a language keeps those in at least ``min_docs``
    of its documents. ``pair`` rows give the distance to each other source over all kept terms,
    the farthest first; ``term`` rows the ``top`` terms that a source uses more than its
    language does. Null texts, languages and sources count as empty ones, and a source without
    terms is compared too. An empty table gives no rows.
    """
    texts = _texts(docs)
    kept = staged(frequent_terms(texts, min_docs), "kept-terms")
    counts = count_terms(texts, kept, shard_terms, scan_terms)
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .groupBy("lang").agg(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))).alias("sources"))
    )
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    heads = sources.join(sizes, "lang", "left").fillna(0, ["kept"])
    # About block_terms terms each, dealt by hash: the sources of a block fit in one task.
    blocks = max(1, kept.count() // block_terms)
    block = F.pmod(F.xxhash64(F.lit("block"), "term"), F.lit(blocks)).alias("block")
    terms = kept.groupBy("lang", block).agg(F.collect_list("term").alias("terms"))
    left = heads.join(terms, "lang", "left").groupBy("lang", "block")
    compared = left.cogroup(counts.select("*", block).groupBy("lang", "block")).applyInArrow(
        _compare(top), "lang string, source string, part string, item string, value long"
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))
