"""Aircraft registry loads: JSON Lines, one aircraft per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.json_text import is_json_object

# Registry members we read; other members of a line are ignored.
REGISTRY_FIELDS = "struct<icao:string,reg:string,icaotype:string,manufacturer:string,model:string,ownop:string,owner:string>"


def _trimmed(line):
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def line_is_object(line) -> F.Column:
    """True when the line, trimmed of white space, is one JSON object."""
    return is_json_object(_trimmed(line))


def read_registry(lines: DataFrame) -> DataFrame:
    """Typed registry fields of every line that is one JSON object.

    Blank, truncated and non-object lines are skipped; members are text exactly as
    decoded (escapes such as ``\\u00c5`` decoded, no trimming), absent members NULL.
    """
    parsed = lines.filter(line_is_object(F.col("line"))).select(
        "load_day", "line_no", F.from_json(_trimmed(F.col("line")), REGISTRY_FIELDS).alias("r")
    )
    return parsed.select("load_day", "line_no", "r.*")


def registry_flags(lines: DataFrame) -> DataFrame:
    """The FAA's display flags of every usable line; only a JSON ``true`` sets one."""
    fields = "struct<icao:string,faa_pia:boolean,faa_ladd:boolean>"
    parsed = lines.filter(line_is_object(F.col("line"))).select(
        "load_day", "line_no", F.from_json(_trimmed(F.col("line")), fields).alias("r")
    )
    flags = [F.coalesce(F.col(f"r.{c}"), F.lit(False)).alias(c) for c in ("faa_pia", "faa_ladd")]
    return parsed.select("load_day", "line_no", F.btrim("r.icao", F.lit("~")).alias("icao"), *flags).filter("icao <> ''")


def skipped_line_counts(lines: DataFrame) -> DataFrame:
    """Per load: lines read and lines skipped as blank, malformed or not an object."""
    ok = line_is_object(F.col("line"))
    return lines.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~ok, 1)).alias("skipped"),
    )
