"""Dropping lines that many documents share, with an index of sorted runs.

Documents arrive in batches. The index keeps one row per line key in sorted runs: a new
batch is anti-joined with the runs, keys not seen before become a run of its own, and keys
seen before go to a log of repeats. Runs of one level are merged into one run of the next
when there are ``fanout`` of them, so a batch never meets more than a few runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import WHITE_SPACE, ascii_lower, let, staged, text_key

KEY = ["h1", "h2"]


class LineRuns:
    """Line keys with the number of documents holding them and the largest document id."""

    def __init__(self, fanout: int = 3) -> None:
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Take in one batch of (h1, h2, doc_id) rows; a document must not span two batches."""
        keys = (
            lines.select(*KEY, "doc_id").distinct()
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last"))
        )
        if self.runs():
            keys = staged(keys, "line-batch")
            seen = reduce(DataFrame.union, self.runs()).select(*KEY)
            self.repeats.append(staged(keys.join(seen, KEY, "left_semi"), "line-repeats"))
            keys = keys.join(seen, KEY, "left_anti")
        self._put(keys, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(staged(run.repartition(*KEY).sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self._put(merged, level + 1)

    def shared(self, least: int) -> DataFrame:
        """Keys held by at least ``least`` documents, with the largest document id."""
        return (
            reduce(DataFrame.union, self.runs() + self.repeats)
            .groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
            .filter(F.col("docs") >= least)
        )


def _line_keys(text: Column, min_chars: int) -> Column:
    """Position and 128-bit key of each line long enough to be judged."""
    trimmed = F.transform(F.split(ascii_lower(text), "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)))
    keyed = F.transform(
        trimmed,
        lambda x, i: F.when(
            F.length(x) >= min_chars,
            F.struct(i.alias("pos"), F.xxhash64(x).alias("h1"), F.xxhash64(F.lit("second"), x).alias("h2")),
        ),
    )
    return F.array_compact(keyed)


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 6, fanout: int = 3
) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them share.

    Lines are compared by their text without outer white space, A-Z lower-cased; shorter
    ones than ``min_chars`` always stay. A shared line stays in the largest ``doc_id``
    that holds it. All input columns come back, ``text`` rewritten (a null text becomes an
    empty one), with ``n_lines`` and ``n_dropped`` in place of columns so named. Rows with the same
    ``doc_id`` count as one document, and so do rows without one.
    """
    lines = staged(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.explode(_line_keys(F.col("text"), min_chars)).alias("line"))
        .select("doc_id", "text_key", "line.*", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")),
        "line-keys",
    )
    index = LineRuns(fanout)
    for batch in range(batches):
        index.add(lines.filter(F.col("batch") == batch))
    shared = staged(index.shared(min_docs), "shared-lines")
    drops = (
        lines.join(shared, KEY)
        .filter(~F.col("doc_id").eqNullSafe(F.col("last")))
        .groupBy("doc_id", "text_key").agg(F.collect_set("pos").alias("drops"))
    )
    text = F.coalesce(F.col("d.text"), F.lit(""))

    def rest(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("x.drops"))
        return F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")

    counted = {
        "text": F.when(F.col("x.drops").isNull(), text).otherwise(let(F.split(text, "\n"), rest)),
        "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.coalesce(F.size("x.drops"), F.lit(0)).cast("long"),
    }
    return docs.alias("d").join(
        staged(drops, "line-drops").alias("x").hint("merge"),
        F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (text_key(F.col("d.text")) == F.col("x.text_key")),
        "left",
    ).select(
        *[F.col(f"d.`{c}`") for c in docs.columns if c not in counted], *[value.alias(name) for name, value in counted.items()]
    )
