"""Resolving links from listing pages against the page URL (RFC 3986 reference resolution)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"


def _remove_dot_segments(path: Column) -> Column:
    """Drop '.' segments and let '..' remove the segment before it."""
    segments = F.split(path, "/")
    folded = F.aggregate(
        F.slice(segments, 2, 1 << 30),
        F.array().cast("array<string>"),
        lambda acc, seg: F.when(seg == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(seg == ".", acc)
        .otherwise(F.array_append(acc, seg)),
    )
    last = F.element_at(segments, -1)
    trailing = F.when(last.isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    return F.concat(F.lit("/"), F.array_join(folded, "/"), trailing)


def resolve_href(page_url: Column, href: Column) -> Column:
    """Absolute URL of ``href`` as linked from ``page_url``.

    Absolute links are kept; ``//host/x`` takes the page's scheme; ``/x`` replaces the
    path; anything else is relative to the page's folder, and ``./`` and ``../``
    segments are removed.
    """
    origin = F.regexp_extract(page_url, _ORIGIN, 1)
    scheme = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    page_path = F.regexp_extract(page_url, _ORIGIN + r"([^?#]*)", 2)
    folder = F.regexp_replace(page_path, r"[^/]*$", "")
    folder = F.when(folder == "", F.lit("/")).otherwise(folder)
    rel_path = F.regexp_extract(href, r"^([^?#]*)", 1)
    rest = F.substring(href, F.length(rel_path) + 1, 1 << 30)
    return (
        F.when(href.rlike(_ABSOLUTE), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(origin, _remove_dot_segments(rel_path), rest))
        .otherwise(F.concat(origin, _remove_dot_segments(F.concat(folder, rel_path)), rest))
    )
