"""Finding secrets in whole texts, including credentials split over several parts.

Strong patterns (an assigned password or key, an access identifier, a long hexadecimal
run) are reported wherever they stand. Weak candidates (a bare 40-character key, a login
name, a connection address) are common in harmless text, so they are reported only when a
complementary part of the same credential stands within ``scope`` characters. That link is
an interval join: parts are dealt to text buckets as wide as the scope, and only
parts whose reach overlaps are compared, so a text full of parts stays cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import let, running_sum, staged, text_key


@dataclass(frozen=True)
class Part:
    """One kind of credential part. ``group`` is measured against ``least`` characters."""

    kind: str
    role: str
    pattern: str
    group: int = 0
    least: int = 1


STRONG = (
    Part("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Part("access", "identity", r"AKIA[A-Z0-9]{16,}"),
    Part("hex", "secret", r"[0-9a-f]{24,}"),
)
WEAK = (
    Part("key", "secret", r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    Part("login", "identity", r"""(?i)\b(?:user|username|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""),
    Part("endpoint", "endpoint", r"""(?i)\b[a-z][a-z0-9+.:-]{1,30}://[^\s"'<>]{3,}"""),
)
SPAN = "array<struct<start:long,rank:int,kind:string,end:long>>"


def _spans(text: Column, part: Part, rank: int) -> Column:
    """Leftmost non-overlapping matches of a part, as code-point spans (end exclusive)."""
    hits = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))

    def located(found: Column) -> Column:
        # Between two matches lies one piece of the split text, so lengths add up to positions.
        gaps = F.slice(F.split(text, part.pattern, -1), F.lit(1), F.size(found))
        steps = F.transform(
            gaps,
            lambda gap, i: (
                F.length(gap) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(F.lit(0))
            ).cast("long"),
        )
        spans = F.zip_with(
            running_sum(steps),
            found,
            lambda start, hit: F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), F.lit(part.kind).alias("kind"),
                (start + F.length(hit)).alias("end"),
            ),
        )
        if not part.group:
            return spans
        values = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group))
        return let(values, lambda v: F.filter(spans, lambda s, i: F.length(F.get(v, i)) >= part.least))

    return let(hits, lambda found: F.when(F.size(found) > 0, located(found)).otherwise(F.array().cast(SPAN)))


def find_secrets(docs: DataFrame, scope: int = 256) -> DataFrame:
    """Spans of secrets per document: ``doc_id``, ``strong`` and ``spans``.

    ``strong`` holds the spans of the strong patterns, ``spans`` those and the linked weak
    candidates, both ordered by start and kind. One row comes back per input row. A null
    text is an empty text; a null ``doc_id`` is kept; other input columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def all_of(parts: tuple[Part, ...], first: int) -> Column:
        return F.sort_array(F.concat(*[_spans(text, p, first + i) for i, p in enumerate(parts)]))

    scanned = staged(
        docs.select(
            "doc_id", text_key(F.col("text")).alias("text_key"),
            all_of(STRONG, 0).alias("strong"), all_of(WEAK, len(STRONG)).alias("weak"),
        ),
        "secret-parts",
    )
    linked = _linked(scanned, scope).groupBy("doc_id", "text_key").agg(F.collect_set("part").alias("linked"))
    found = scanned.alias("a").join(
        linked.alias("b"),
        F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_key") == F.col("b.text_key")),
        "left",
    )
    return found.select(
        "a.doc_id", "a.strong",
        F.when(F.col("b.linked").isNull(), F.col("a.strong"))
        .otherwise(F.sort_array(F.concat("a.strong", "b.linked"))).alias("spans"),
    )


def _linked(scanned: DataFrame, scope: int) -> DataFrame:
    """Weak parts with a complementary part in reach, one row per text bucket they meet in."""
    role = F.element_at(F.create_map(*[F.lit(x) for p in STRONG + WEAK for x in (p.kind, p.role)]), F.col("part.kind"))
    several = scanned.filter((F.size("weak") > 0) & (F.size("weak") + F.size("strong") > 1))

    def dealt(parts: Column, reach: int) -> DataFrame:
        return (
            several.select("doc_id", "text_key", F.explode(parts).alias("part"))
            .withColumn("role", role)
            .withColumn("low", F.greatest(F.col("part.start") - reach, F.lit(0)))
            .withColumn("high", F.col("part.end") + reach)
            .withColumn("bucket", F.explode(F.sequence(F.floor(F.col("low") / scope), F.floor(F.col("high") / scope))))
        )

    weak, other = dealt(F.col("weak"), scope).alias("w"), dealt(F.concat("strong", "weak"), 0).alias("o")
    # Every credential has a secret; an identity and an endpoint alone are harmless.
    complementary = (F.col("w.role") == "secret") != (F.col("o.role") == "secret")
    return weak.join(
        other,
        F.col("w.doc_id").eqNullSafe(F.col("o.doc_id"))
        & (F.col("w.text_key") == F.col("o.text_key"))
        & (F.col("w.bucket") == F.col("o.bucket"))
        & (F.col("o.low") < F.col("w.high")) & (F.col("o.high") > F.col("w.low"))
        & complementary,
        "left_semi",
    ).select("doc_id", "text_key", "part")
