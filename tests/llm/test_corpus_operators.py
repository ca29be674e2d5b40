"""Corpus operators against plain-Python versions, on small documents made up for the test."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import (
    credentials, jaccard_join, katz, line_dedup, mixing, packing, quality_model, quality_rules, surrogates, token_blocks, vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard int, n_lines int"
SHARED = "This sentence stands in many of the documents made up here."


def words(dice: random.Random, n: int) -> str:
    return " ".join(dice.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda".split()) + str(dice.randrange(40)) for _ in range(n))


def made_up() -> list[tuple]:
    dice = random.Random(5)
    texts = [words(dice, dice.randrange(12, 120)) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", texts[2].upper(), f"{SHARED}\nown line", None, "", " \n\t", "one two", "x" * 30_000]
    texts += [f"{words(dice, 20)}\n  {SHARED.lower()} \n{words(dice, 5)}" for _ in range(6)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "extra", 1, 2) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, "a row without an id", None, None, 3, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_weak_credentials_need_a_partner(spark):
    key = "Zx9" + "aB3dE6gH" * 4 + "qRs7T"  # a made-up key
    texts = [f"AKIA{'Q' * 16} then {key}", f"only {key}", "user: somebody at https://example.org/x", "user: somebody, password = abcdef12", None, "x" * 5000 + f" AKIA{'Q' * 16} " + "y " * 400 + key]
    found = by_id(credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    kinds = {i: [s["kind"] for s in r["spans"]] for i, r in found.items()}
    assert kinds == {0: ["access", "key"], 1: [], 2: [], 3: ["login", "assign"], 4: [], 5: ["access"]}
    assert [(s["start"], s["end"]) for s in found[0]["spans"]] == [(0, 20), (26, 66)]


def test_keys_in_settings_and_beside_endpoints(spark):
    key = "Zx9" + "aB3dE6gH" * 4 + "qRs7T"  # a made-up key
    texts = [f"AWS_ACCESS_KEY_ID=AKIA{'Q' * 16}\nAWS_SECRET_ACCESS_KEY={key}", f"{key} https://example.org/x", f"AWS_SECRET_ACCESS_KEY={key}"]
    found = by_id(credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {i: [s["kind"] for s in r["spans"]] for i, r in found.items()} == {0: ["access", "key"], 1: ["key", "endpoint"], 2: []}


def test_mix_meets_targets_and_repeats(docs, rows, nothing):
    plan, draws = mixing.plan_mix(docs, block_words=50, shard_blocks=4)
    targets = {r["source_no"]: r["target"] for r in plan.collect()}
    taken = collections.Counter()
    for r in draws.collect():
        taken[r["source_no"]] += r["words"]
    assert plan.count() == len(rows)
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert set(draws.collect()) == set(mixing.plan_mix(docs, block_words=50, shard_blocks=4)[1].collect())
    assert mixing.mixed(nothing).count() == 0


def test_shared_lines_stay_in_the_last_document(docs, rows, nothing):
    found = by_id(line_dedup.drop_shared_lines(docs))
    holders = [r[0] for r in rows if SHARED.lower() in (r[1] or "").lower()]
    assert {i for i, r in found.items() if r["n_dropped"]} == set(holders) - {max(holders)}
    assert found[holders[0]]["text"] == "own line" and found[44]["text"] == "" and found[holders[0]]["kept"] == "extra"
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_repeated_words_and_limits(docs, rows):
    found = by_id(quality_rules.judge(docs, ["doc_id", "text"]))
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        twice = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(5)}
        assert (found[i]["measures"]["words"]["n_words"], found[i]["measures"]["words"]["n_repeat_words"]) == (len(w), len(twice))


def test_junk_does_not_set_its_own_limit(spark):
    dice = random.Random(3)
    # Two of five texts are junk made up for the test: a run of symbols after every word.
    texts = [re.sub(r"(?= |$)", "###", words(dice, 40)) if i % 5 < 2 else words(dice, 40) for i in range(400)]
    frame = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = by_id(quality_rules.judge(frame, ["doc_id"]))
    assert not any(r["base_failed"] for r in found.values())
    assert {i for i, r in found.items() if r["kept"]} == {i for i in range(400) if i % 5 >= 2}


def test_components_equal_brute_force(docs, rows, nothing):
    sets = []
    for _, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            root = [root[a] if x == root[b] else x for x in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    want = sorted(((rows[i][0], len(sets[i]), least[root[i]]) for i in range(len(rows))), key=str)
    found = jaccard_join.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == want
    assert jaccard_join.one_per_group(docs).count() == len({root[i] for i in range(len(rows)) if sets[i]}) + 3
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_backoff_model_sums_to_one(spark):
    texts, vocabulary = ["a b a c", "a b", "b c a b", "c c a"], ["a", "b", "c", "unseen"]
    probes = ["", *vocabulary, *(f"{w} {v}" for w in vocabulary for v in vocabulary)]
    frame = spark.createDataFrame(list(enumerate(texts + probes)), "doc_id long, text string")
    found = by_id(katz.log_probabilities(frame, f"doc_id < {len(texts)}"))
    assert found[0]["train_tokens"] == 17 and found[len(texts) + 4]["n_known"] == 1
    empty, *rest = [10 ** found[len(texts) + i]["score"] for i in range(len(probes))]
    one, two = np.array(rest[:4]), np.array(rest[4:]).reshape(4, 4)
    # If the chances after every word add up to one, these equations give the inverse chance
    # of an end after each word; those after the start of a text must then add up to one too.
    inverse_end = np.linalg.solve(two - np.diag(one), -one)
    assert math.isclose(empty + one @ inverse_end, 1, rel_tol=1e-9)


def test_totals_above_32_bits(spark):
    keys, most = np.array([6, 3, 9, 4], np.uint64), 2**31 - 1
    asked = [r for b in (0, 1) for r in token_blocks.ask(b, keys, np.array([most, 1, 2, 3], np.int32), 2).to_pylist()]
    requests = spark.createDataFrame([tuple(r.values()) for r in asked], token_blocks.REQUESTS)
    totals = token_blocks.key_totals(requests, 2, np.int32, histogram=6)
    assert token_blocks.answered(keys, totals.filter("block = 1").toArrow(), np.int32).tolist() == [2 * most, 2, 4, 6]
    assert katz.Counted(totals).tokens == 2 * most + 12


def test_packing_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = packing.Encoder(path, 1)
    for text in ["It's 3 o'clock\n\n  now", "naïve Öl ²³ 中文 \x1c x", "<|endoftext|> a", ""]:
        assert np.frombuffer(encode.encode(text), "<u4").tolist() == [*encode.tokenizer.encode(text, add_special_tokens=False).ids, 1]
    pieces = packing.pack(docs, path, longest=64).collect()
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 64 and len(p["ids"]) == 4 * p["length"] for p in pieces)
    joined = b"".join(p["ids"] for p in sorted((p for p in pieces if p["doc_id"] == 7), key=lambda p: p["start"]))
    assert encode.tokenizer.decode(np.frombuffer(joined, "<u4")[:-1].tolist()) == rows[7][1]
    assert sum(p["start"] == 0 for p in pieces) == len(rows)


def test_nearest_equals_brute_force(spark):
    dice = np.random.default_rng(2)
    x = dice.integers(-4, 5, (300, 6)) / 64
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [1.0, None]), (302, [float("nan")]), (None, [1.0])]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=7, block_rows=100)
    score = np.floor(64 * x).astype(int) @ np.floor(64 * x).astype(int).T
    want = [(q, r + 1, i, score[q, i]) for q in range(0, 300, 50) for r, i in enumerate(sorted((i for i in range(300) if i != q), key=lambda i: (-score[q, i], i))[:7])]
    assert sorted(map(tuple, found.collect())) == want


def test_classifier_learns_and_needs_no_labels(docs, spark):
    dice = random.Random(1)
    texts = [words(dice, 30) if i % 2 else " ".join(f"{w} |||" for w in words(dice, 30).split()) for i in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(1, None), (None, 1)], "doc_id long, label int")
    scores = by_id(quality_model.score_quality(frame, labels))
    assert np.mean([(scores[i]["score"] >= 0.5) == i % 2 for i in range(200, 300)]) > 0.95
    assert {r["score"] for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_surrogates_are_distinct_and_consistent(spark):
    # All people, numbers and addresses here are made up.
    texts = ["Mrs Anna Berg, anna@example.org, +1 (555) 010-2030", "Mr Berg wrote to anna@example.org from 10.20.30.40.", "Nothing here.", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(surrogates.replace_private_data(frame, "key"))
    first, second = found[0]["text"], found[1]["text"]
    assert not re.search("Anna|Berg|anna@|010-2030|10.20.30.40", first + second)
    assert re.fullmatch(r"Mrs \w+a (\w+), (\S+), \+\d \(\d{3}\) \d{3}-\d{4}", first)
    surname, mail = re.fullmatch(r"Mrs \w+ (\w+), (\S+), .*", first).groups()
    assert second.startswith(f"Mr {surname} wrote to {mail} from ")
    assert found[2]["text"] == texts[2] and found[3]["text"] is None


def test_every_mention_of_a_name_is_one_person(spark):
    # All people here are made up.
    texts = [
        "Anna is in. Mrs Anna Berg called. Berg said: BERG's car, Anna-Berg, Bergen. Ms Anna left, Herr Dr. Berg too.",
        "Dr Anna Berg", "Dr Kim Olsen", "Berg and Anna without a form of address.",
    ]
    found = by_id(surrogates.replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    given, surname = re.fullmatch(r"Dr (\w+a) (\w+)", found[1]["text"]).groups()
    assert found[0]["text"] == (
        f"{given} is in. Mrs {given} {surname} called. {surname} said: {surname.upper()}'s car, {given}-{surname}, Bergen. "
        f"Ms {given} left, Herr Dr. {surname} too."
    )
    assert re.fullmatch(r"Dr \w+en \w+", found[2]["text"]) and found[3]["text"] == texts[3]


def test_telephone_numbers_of_any_grouping(spark):
    # Made-up numbers in the groupings of several countries.
    numbers = [
        "+15550102030", "(555)010-2030", "+1(555)010-2030", "+49 30 01020304", "030/01020304", "06 00 01 02 03", "+33 6 00 01 02 03",
        "+44 (0)20 7946 0958", "+7 495 000-01-02", "8 (495) 000-01-02", "+45 00 01 02 03", "+49 30 01 02 03 04", "+34 91 000 01 02",
    ]
    others = "2024-01-02, 05/2024, 01-02-03-04-05-06."
    texts = [f"Call {number} 10.20.30.40 or not, {others}" for number in numbers]
    found = by_id(surrogates.replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    for i, number in enumerate(numbers):
        called, rest = re.fullmatch(r"Call (.+) 10\.\d+\.\d+\.\d+ or not, (.*)", found[i]["text"]).groups()
        assert re.sub(r"\d", "0", called) == re.sub(r"\d", "0", number) and called != number
        assert rest == others and found[i]["n_replaced"] == 2


def test_one_surrogate_however_a_value_is_written(spark):
    # All people, numbers and addresses here are made up.
    texts = [
        "Anna.Berg@example.org, +1 (555) 010-2030, DE00 1234 5678 9012 3456 78, 4000 0000 0000 0002, 2001:db8:0:0:0:0:0:7.",
        "anna.berg@example.org, +15550102030, DE00123456789012345678, 4000-0000-0000-0002, 2001:DB8:0:0:0:0:0:7.",
        "Hello, my name is John Smith. Smith wrote it at 12:30:45; std::cout, AB12, f(a::b).",
    ]
    found = by_id(surrogates.replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    first, second = (found[i]["text"] for i in (0, 1))
    for before, after in zip(texts, (first, second)):
        parts = list(zip(before.rstrip(".").split(", "), after.rstrip(".").split(", "), strict=True))
        assert all(a.lower() != b.lower() for a, b in parts)
        assert [re.sub("[0-9]", "0", re.sub("[A-Z]", "A", a)) for a, _ in parts[1:4]] == [re.sub("[0-9]", "0", re.sub("[A-Z]", "A", b)) for _, b in parts[1:4]]
    plain = [re.sub(r"[^\w,@.:]", "", text).lower() for text in (first, second)]
    assert plain[0] == plain[1]
    name = re.fullmatch(r"Hello, my name is (\w+) (\w+)\. (\w+) wrote it at 12:30:45; std::cout, AB12, f\(a::b\)\.", found[2]["text"])
    assert name and name[2] == name[3] != "Smith" and name[1] != "John"
