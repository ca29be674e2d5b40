"""Document quality rules whose limits follow the data.

Fixed cut-offs suit one language and one source at a time. Here each (language, source)
group gets limits from quantile sketches of its own documents. Sketches merge, so a
group too small to judge by itself uses the merged sketch of its language, and a small
language that of the whole corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import WHITE_SPACE, WORD, let, staged

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
#: Share measured per document, and the least spread that is taken for granted: groups in
#: which nearly all documents have none of something would otherwise reject the first trace.
SHARES = {"symbol_share": 0.02, "capital_share": 0.05, "shout_share": 0.02, "echo_share": 0.05, "repeat_share": 0.07, "dup_line_share": 0.15}


def repeated_words(words: Column) -> Column:
    """Words standing in a window of five words that occurs twice or more in the text.

    Windows are compared by 64-bit hashes of their word sequence.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )

    def covered(starts: Column) -> Column:
        # Sorted starts; each window adds the words that the next one does not hold.
        added = F.transform(
            starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))
        )
        return F.aggregate(added, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeats(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            ordered,
            lambda o: F.filter(
                o,
                lambda x, k: F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.when(k > 0, F.get(o, k - 1)["h"] == x["h"]), F.lit(False)),
            ),
        )
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    counted = let(
        windows,
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(repeats(found)),
    )
    return F.when(F.size(words) >= WINDOW, counted).otherwise(F.lit(0).cast("long"))


def measured(docs: DataFrame) -> DataFrame:
    """Adds the counts that the rules use; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)

    def without(of: str, chars: Column) -> Column:
        return F.length(F.regexp_replace(chars, of, ""))

    def marks(m: Column) -> Column:
        # One pass over the text leaves its rare characters; they are counted from there.
        return F.struct(
            (F.length(text) - F.length(m) + without(r"[\x20\x09-\x0D]", m)).cast("long").alias("word_chars"),
            (F.length(m) - without(SYMBOLS, m)).cast("long").alias("n_symbols"),
            (F.length(m) - without("[A-Z]", m)).cast("long").alias("n_capitals"),
            (F.length(m) - without("!", m)).cast("long").alias("n_shouts"),
        )

    def words(w: Column) -> Column:
        echoes = F.filter(w, lambda x, i: F.when(i > 0, F.get(w, i - 1) == x).otherwise(F.lit(False)))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.size(echoes).cast("long").alias("n_echoes"),
            repeated_words(w).alias("n_repeat_words"),
        )

    counts = F.struct(
        let(F.regexp_replace(text, r"[^A-Z!#*$%&|<>\x20\x09-\x0D]+", ""), marks).alias("marks"),
        let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), words).alias("words"),
        let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("lines"),
    )
    return docs.withColumn("measures", counts)


def _shares() -> dict[str, Column]:
    marks, words, lines = (F.col(f"measures.{x}") for x in ("marks", "words", "lines"))
    chars, n_words = F.greatest(marks["word_chars"], F.lit(1)), F.greatest(words["n_words"], F.lit(1))
    return {
        "symbol_share": marks["n_symbols"] / chars,
        "capital_share": marks["n_capitals"] / chars,
        "shout_share": marks["n_shouts"] / chars,
        "echo_share": words["n_echoes"] / n_words,
        "repeat_share": words["n_repeat_words"] / n_words,
        "dup_line_share": lines["n_dup_lines"] / F.greatest(lines["n_lines"], F.lit(1)),
    }


def limits(docs: DataFrame, reach: float, least: int) -> DataFrame:
    """Upper limit of each share per (lang, source), from the lower half of its documents.

    Junk has high shares, so it moves the upper quartile once it is a quarter of a group, but
    the median and what lies below only from a half on. The upper quartile is therefore taken
    to lie as far above the median as the lower one lies below; the limit is that plus
    ``reach`` times the distance between the two.
    """
    by_group = docs.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(share).alias(name) for name, share in _shares().items()]
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in SHARES]]
    groups = staged(by_group, "quality-sketches")
    langs, corpus = groups.groupBy("lang").agg(*merged), groups.agg(*merged).first()

    def chosen(name: str) -> Column:
        sketch = F.when(F.col("g.n") >= least, F.col(f"g.{name}")).when(F.col("l.n") >= least, F.col(f"l.{name}"))
        lower_half = F.kll_sketch_get_quantile_double(
            sketch.otherwise(F.lit(corpus[name])), F.array(F.lit(0.25), F.lit(0.5))
        )

        def limit(q: Column) -> Column:
            spread = q[1] - q[0]
            return q[1] + spread + reach * F.greatest(2 * spread, F.lit(SHARES[name]))

        return let(lower_half, limit).alias(name)

    return (
        groups.alias("g")
        .join(langs.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
        .select("g.lang", "g.source", F.struct(*[chosen(name) for name in SHARES]).alias("limits"))
    )


def judge(docs: DataFrame, columns: list[str], reach: float = 3.0, least: int = 200) -> DataFrame:
    """The named columns of all documents, with ``measures``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ten words, or with over a fifth of their words in
    repeated windows. ``kept`` is false for those and for documents above a limit
    of their group. Null languages and sources form groups of their own.
    """
    carried = [F.col(c) for c in columns if c not in ("lang", "source")]
    work = staged(measured(docs).select("lang", "source", *carried, "measures"), "quality-measures")
    n = F.col("measures.words")
    base_failed = (n["n_words"] < 10) | (100 * n["n_repeat_words"] > 20 * n["n_words"])
    within = reduce(lambda a, b: a & b, [share <= F.col("group_limits.limits")[name] for name, share in _shares().items()])
    group_limits = limits(work, reach, least).alias("group_limits")
    return (
        work.alias("d")
        .join(
            group_limits,
            F.col("d.lang").eqNullSafe(F.col("group_limits.lang")) & F.col("d.source").eqNullSafe(F.col("group_limits.source")),
        )
        .select(*[f"d.{c}" for c in columns], "measures", base_failed.alias("base_failed"), (~base_failed & within).alias("kept"))
    )
