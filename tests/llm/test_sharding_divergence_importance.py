"""Sharding, source divergence and importance resampling against plain-Python versions, on made-up documents."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import divergence, importance, perfect_hash, sharding

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: The last columns have names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, shard string, rank int"


def made_up() -> list[tuple]:
    dice = random.Random(12)
    vocabulary = ["alpha", "Beta", "GAMMA", "naïve", "ÖL", "中文", "x1", "2024", "it's", " ", "end.", "a--b", "ǅ", "é\x85è"]

    def text(n: int) -> str:
        return "".join(dice.choice(vocabulary) + dice.choice([" ", "  ", "\n", ", "]) for _ in range(n))

    texts = [text(dice.randrange(5, 60)) for _ in range(90)] + [None, "", " \n", "y" * 40_000, text(9000)]
    texts += [texts[0]] * 30
    rows = [(i, t, dice.choice(["en", "de", None]), dice.choice(["s1", "s2", "s3", None, ""]), "own", i) for i, t in enumerate(texts)]
    return [*rows, rows[4], rows[4], (None, texts[1], "fr", "s1", None, None), (None, texts[2], "fr", None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


def test_jump_hash_moves_keys_only_to_new_shards():
    def jump(key: int, shards: int) -> int:
        found, target = -1, 0
        while target < shards:
            found = target
            key = (key * 2862933555777941757 + 1) % 2**64
            target = int((found + 1) * (2.0**31 / ((key >> 33) + 1)))
        return found

    keys = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    for shards in (1, 2, 16, 17, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [jump(int(k), shards) for k in keys]
    before, after = sharding.jump_hash(keys, 16), sharding.jump_hash(keys, 20)
    moved = before != after
    assert (after[moved] >= 16).all() and abs(moved.mean() - 4 / 20) < 0.03


def test_every_row_has_a_slot_in_its_shard(docs, rows, nothing, tmp_path):
    keyed = docs.withColumn("size", F.length("text"))
    placed = sharding.place(keyed, "doc_id", 4, ("text",), grown=6)
    found = placed.collect()
    assert in_order((r["doc_id"], r["text"], r["lang"], r["rank"]) for r in found) == in_order((r[0], r[1], r[2], r[5]) for r in rows)
    slots = collections.defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] == r["shard"] or r["grown_shard"] >= 4
    assert set(slots) == set(range(4)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in found if r["doc_id"] == 4}) == 1
    assert sharding.place(nothing, "doc_id", 4).count() == 0
    sharding.write_shards(placed, f"{tmp_path}/shards")
    written = placed.sparkSession.read.parquet(f"{tmp_path}/shards")
    assert written.count() == len(rows)


def test_perfect_hash_gives_each_key_its_slot(spark):
    keys = [f"term{i}".encode() for i in range(3000)] + ["中文".encode()]
    table = perfect_hash.PerfectHash(keys)
    assert sorted(table.slots(keys, perfect_hash.hashes(keys)).tolist()) == list(range(len(keys)))
    others = [b"", b"term3000", b"Term1"]
    assert table.slots(others, perfect_hash.hashes(others)).tolist() == [-1] * 3
    assert perfect_hash.PerfectHash([]).slots(others, perfect_hash.hashes(others)).tolist() == [-1] * 3
    hashed = spark.createDataFrame([(k.decode(),) for k in keys[-3:]], "k string").select(F.xxhash64("k")).collect()
    assert [r[0] % 2**64 for r in hashed] == perfect_hash.hashes(keys[-3:]).tolist()


def test_keys_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(perfect_hash, "hashes", lambda keys: np.full(len(keys), 7, np.uint64))
    table = perfect_hash.PerfectHash([b"a", b"b", b"c"])
    assert sorted(table.slots([b"a", b"b", b"c"], perfect_hash.hashes([1] * 3)).tolist()) == [0, 1, 2]
    assert table.slots([b"d"], perfect_hash.hashes([1])).tolist() == [-1]


def expected_divergence(rows, min_docs, top):
    frequency, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        frequency[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang, documents in frequency.items():
        kept = [t for t, n in documents.items() if n >= min_docs]
        sources = [s for l, s in counts if l == lang]

        def shares(n):
            total = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), collections.Counter()))
        for s in sources:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-apart(own[s][t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                for rank, (value, item) in enumerate(items):
                    yield (lang, s, part, item.decode(), -value, rank + 1)


def test_divergence_equals_brute_force(docs, rows, nothing):
    want = in_order(expected_divergence(rows, 5, 3))
    assert {r[2] for r in want} == {"pair", "term"} and {r[0] for r in want} == {"", "en", "de", "fr"}
    assert in_order(divergence.source_divergence(docs, min_docs=5, top=3).collect()) == want
    # Many small shards, a scan for every few terms and blocks of two terms change nothing.
    assert in_order(divergence.source_divergence(docs, 5, 3, block_terms=2, shard_terms=2, scan_terms=10).collect()) == want
    assert divergence.source_divergence(nothing).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, totals = [3, 10**16 + 1, 8 * 10**17, 1], [7, 3 * 10**16, 8 * 10**17, 8 * 10**17]
    found = divergence.share(np.array(counts), np.array(totals)).tolist()
    assert found == [1 + 10**9 * c // t for c, t in zip(counts, totals)]


def test_run_hashes_equal_those_of_the_runs():
    texts = ["One  two,THREE\nfour", "", "naïve 中文 x" + "y" * 5000, "last"]
    found, owners, counts = importance.run_hashes([t.encode() for t in texts], 3)
    want = collections.Counter()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        assert counts[i] == len(words)
        want.update((i, zlib.crc32(" ".join(words[a:b]).encode())) for a in range(len(words)) for b in range(a + 1, min(a + 3, len(words)) + 1))
    assert collections.Counter(zip(owners.tolist(), found.tolist())) == want


def test_resampling_equals_brute_force(spark, docs, rows, nothing):
    target = ["Alpha beta gamma", "2024 x1 alpha", None, "中文"]

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(x.encode()) % 500 for x in (*words, *map(" ".join, zip(words, words[1:])))]

    own, wanted = collections.Counter(), collections.Counter()
    for r in rows:
        own.update(runs(r[1])[1])
    for t in target:
        wanted.update(runs(t)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 500) / ((own[b] + 1) * (wanted.total() + 500)))) for b in range(500)]
    want = []
    for doc_id, text, *_ in rows:
        n, buckets = runs(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        want.append((doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(docs, frame, min_words=15, buckets=500)
    rated = found.collect()
    named = ("doc_id", "n_features", "weight", "score", "n_words")
    assert in_order(tuple(r[c] for c in named) for r in rated if r["doc_id"] is not None) == in_order(r for r in want if r[0] is not None)
    able = sorted((r for r in rated if r["n_words"] >= 15), key=lambda r: (-r["score"], r["doc_id"] is None, r["doc_id"] or 0))
    drawn = sorted((r for r in rated if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(able) // 4 + 1))
    assert [(r["score"], r["doc_id"]) for r in drawn] == [(r["score"], r["doc_id"]) for r in able[: len(drawn)]]
    chosen = importance.drawn_documents(docs, found)
    assert chosen.columns == docs.columns and {r["doc_id"] for r in chosen.collect()} == {r["doc_id"] for r in drawn}
    assert importance.resample(nothing, frame).count() == 0
    assert importance.resample(docs, nothing).count() == len(rows)
