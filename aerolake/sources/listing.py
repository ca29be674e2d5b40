"""Links on archive directory listing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import base_name, resolve_href

_COMMENT = r"(?s)<!--.*?-->"
# A tag ends at the first '>' outside quotes.
_A_TAG = r"""(?is)<a(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_VALUE = r"""(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+))"""
# The value of the tag's own href, past all attributes before it.
_HREF = (
    r"""(?is)^<a(?:[\s/]++(?!href[\s=/>])[^\s=>/"']++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+)*+[\s/]++href\s*=\s*""" + _VALUE
)
_NUMERIC_ENTITY = r"&#(?:[xX][0-9A-Fa-f]{1,6}|[0-9]{1,7});"


def _unescaped(text: Column) -> Column:
    """Text with character references by number, and those of markup characters, decoded."""
    def character(entity: Column) -> Column:
        digits = F.regexp_replace(entity, "[&#xX;]", "")
        code = F.when(F.lower(entity).startswith("&#x"), digits).otherwise(F.conv(digits, 10, 16))
        return F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")

    numeric = F.array_distinct(F.regexp_extract_all(text, F.lit(_NUMERIC_ENTITY), F.lit(0)))
    text = F.aggregate(numeric, text, lambda done, entity: F.replace(done, entity, character(entity)))
    for entity, plain in (("&quot;", '"'), ("&apos;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def page_links(pages: DataFrame) -> DataFrame:
    """Every ``<a>`` tag of every page, in document order: ``page_url, link_pos, href``.

    ``link_pos`` counts all ``a`` tags outside comments from 0; ``href`` is NULL for a tag without one.
    """
    tags = pages.select(
        F.col("url").alias("page_url"),
        F.posexplode(F.regexp_extract_all(F.regexp_replace("html", _COMMENT, ""), F.lit(_A_TAG), 0)).alias("link_pos", "tag"),
    )
    href = F.coalesce(
        *[F.nullif(F.regexp_extract("tag", _HREF, i), F.lit("")) for i in (1, 2, 3)]
    )
    href = _unescaped(href)
    has_href = F.col("tag").rlike(_HREF)
    return tags.select(
        "page_url",
        F.col("link_pos").cast("long").alias("link_pos"),
        F.when(has_href, F.coalesce(href, F.lit(""))).alias("href"),
    )


def listing_links(pages: DataFrame, suffix: str = ".json.gz") -> DataFrame:
    """Links whose href ends in ``suffix`` exactly, resolved against the page URL."""
    links = page_links(pages).filter(F.col("href").endswith(suffix))
    url = resolve_href(F.col("page_url"), F.col("href"))
    return links.select("page_url", "link_pos", "href", url.alias("url")).withColumn(
        "file_name", base_name(F.col("url"))
    )


def page_order(page_url) -> tuple:
    """Listing order of a page: its shard, then its page number, from the query string."""
    shard = F.regexp_extract(page_url, r"[?&]shard=([0-9]+)", 1).try_cast("long")
    page = F.regexp_extract(page_url, r"[?&]page=([0-9]+)", 1).try_cast("long")
    return shard, page
