"""One job per corpus operator: reads a table folder, returns one digest row per result."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import (
    credentials, divergence, importance, jaccard_join, katz, line_dedup, mixing, packing, quality_model, quality_rules, sharding,
    surrogates, vector_search,
)
from aerolake.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts of the strong kinds, their digest, and every span."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return credentials.find_secrets(documents(spark, root)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed("strong"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures per document and whether it is kept."""
    return quality_rules.judge(documents(spark, root), ["doc_id"]).select(
        "doc_id", "measures.words.n_words", "measures.marks.word_chars", "measures.marks.n_symbols",
        "measures.lines.n_dup_lines", "measures.words.n_repeat_words", "base_failed", "kept",
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's target."""
    plan, draws = mixing.plan_mix(documents(spark, root))
    taken = draws.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    drawn = (
        (F.col("p.source_no") == F.col("t.source_no")) & (F.col("p.start") == F.col("t.start")) & (F.col("p.size") > 0)
    )
    return plan.alias("p").join(taken.alias("t"), drawn, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped per document because many documents share them, and a digest of the rest."""
    return line_dedup.drop_shared_lines(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Token sequences of power-of-two lengths, with a checksum of their ids."""
    return packing.pack(documents(spark, root), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return jaccard_join.near_duplicates(documents(spark, root)).select("doc_id", "n_shingles", "component_id")


def text_log_probability(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every text under a model trained on six sevenths of them."""
    return katz.log_probabilities(documents(spark, root), "coalesce(crc32(cast(doc_id AS string)), 0) % 7 <> 2")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality probability of every document; a third of the ids never teaches."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, root, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality_model.score_quality(documents(spark, root), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def private_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with private data replaced by surrogates. Without SURROGATE_KEY each run draws its own key."""
    docs = documents(spark, root).select("doc_id", "text")
    return surrogates.replace_private_data(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex())


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in 16 shards, and its shard once there are 17."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = documents(spark, root).select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return sharding.place(sized, "doc_id", 16, ("text_crc32", "size"), grown=17).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of each source lies from the others of its language, and its typical terms."""
    return divergence.source_divergence(documents(spark, root))


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return importance.resample(documents(spark, root), read_table(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
