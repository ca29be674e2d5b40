"""The staged corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from aerolake.llm import packing

#: Extra columns named like those that operators add.
SCHEMA = (
    "kept string, doc_id long, text string, measures int, lang string, source string, n_chars long, n_lines int, shard string, "
    "`odd.name` int, place int, text_key long"
)


def made_up() -> list[tuple]:
    dice = random.Random(8)
    common = "This long sentence stands in a good many of the documents made up here."

    def text(n: int) -> str:
        return "\n".join(" ".join(f"word{dice.randrange(5000)}" for _ in range(12)) for _ in range(n))

    texts = [text(dice.randrange(3, 12)) for _ in range(60)]
    texts += [f"{common}\n{text(4)}" for _ in range(8)] + [texts[0]] * 3 + [texts[1] + " more", None, "", "too short"]
    return [
        (f"k{i}", i, t, i, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), -i, f"x{i}", i, i, i) for i, t in enumerate(texts)
    ]


def test_stages_keep_columns_and_whole_documents(spark, tmp_path):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    known, before = {r[1]: r for r in rows}, {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        found = docs.collect()
        if name == "packing":
            break
        assert docs.columns == [f.name for f in spark.createDataFrame([], SCHEMA).schema]
        for r in found:
            same = [c for c in docs.columns if c not in ("text", "n_chars")]
            assert [r[c] for c in same] == [known[r["doc_id"]][docs.columns.index(c)] for c in same]
            assert r["n_chars"] == len(r["text"])
            if name in ("near duplicates", "source mixing"):
                assert r["text"] == before[r["doc_id"]]
        ids = [r["doc_id"] for r in found]
        if name == "quality rules":
            assert set(ids) == set(range(72))
        elif name == "line dedup":
            assert sum("This long sentence" in r["text"] for r in found) == 1
        elif name == "near duplicates":
            assert len(ids) == len(set(ids)) == 68
        before = {r["doc_id"]: r["text"] for r in found}
    drawn = {}
    for r in found:
        drawn.setdefault(r["doc_id"], []).append(r)
    encode = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1).encode
    for i, pieces in drawn.items():
        whole = len(encode(before[i])) // 4
        assert sum(p["length"] for p in pieces) % whole == 0
        assert np.frombuffer(min(pieces, key=lambda p: p["start"])["ids"], "<u4")[0] == np.frombuffer(encode(before[i]), "<u4")[0]


def test_stages_take_empty_tables(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
