"""From raw documents to training sequences, in stages.

Each stage is a function of (spark, documents, table folder). All but the last return the columns of
``documents``, whatever their names; what a stage returns is written, and the written table handed on, so a
lost executor never costs more than the stage at work. A stage begins by deleting the tables that
the one before staged for itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import jaccard_join, line_dedup, mixing, packing, quality_rules
from aerolake.llm.queries import documents, tokenizer_file
from aerolake.llm.text import discard_all
from aerolake.runtime import new_run_dir
from aerolake.sinks.tables import remove_own_folder

#: The columns that operators read; all others only pass through.
READ = ("doc_id", "text", "lang", "source")


def _kept(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that an operator returns, with the columns of ``docs``.

    Columns that it does not read are renamed meanwhile, so that none clashes with its own.
    """
    discard_all(docs.sparkSession)
    plain = docs.toDF(*[c if c in READ else f"other_{i}" for i, c in enumerate(docs.columns)])
    return operator(plain).select(*plain.columns).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return _kept(docs, lambda plain: quality_rules.judge(plain, plain.columns).filter("kept"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    rest = _kept(docs, line_dedup.drop_shared_lines)
    return rest.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rest


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _kept(docs, jaccard_join.one_per_group)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn whole to the target weights of their sources, shuffled within shards."""
    return _kept(docs, lambda plain: mixing.mixed(plain).repartition("shard").sortWithinPartitions("shard", "place"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of power-of-two lengths, those of equal length together."""
    discard_all(spark)
    spread = F.pmod(F.xxhash64("sequence_id"), F.lit(64))  # over 64 tasks at most for each length
    return packing.pack(docs, tokenizer_file()).repartition("length", spread).sortWithinPartitions("length")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs, written = documents(spark, root), None
    for name, stage in STAGES:
        result, path = stage(spark, docs, root), new_run_dir(spark, f"stage-{name.replace(' ', '-')}")
        result.write.option("compression", "zstd").parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        if written:
            remove_own_folder(spark, written)
        written = path
    return docs
