"""Aircraft whose positions may not be published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.sources.registry import registry_flags

# Bits of the feed's dbFlags: a privacy address, and a limited display of aircraft data.
PIA_FLAG, LADD_FLAG = 4, 8


def one_spelling(address: Column) -> Column:
    """An address without regard to letter case, and to spaces and '~' at either end."""
    return F.lower(F.btrim(address, F.lit(" ~")))


def withheld_aircraft(registry_lines: DataFrame, obs: DataFrame) -> DataFrame:
    """(address, reasons) of private aircraft, by their one spelling.

    In the registry, the record of each icao that was loaded last decides; in the feed, any report.
    """
    latest = registry_flags(registry_lines).groupBy("icao").agg(
        F.max_by(F.struct("faa_pia", "faa_ladd"), F.struct("load_day", "line_no")).alias("f")
    )
    reports = obs.filter(F.col("hex").isNotNull() & (F.col("dbFlags").bitwiseAND(F.lit(PIA_FLAG | LADD_FLAG)) != 0))
    named = [
        (latest.filter("f.faa_pia"), "icao", "registry: privacy address"),
        (latest.filter("f.faa_ladd"), "icao", "registry: limited display"),
        (reports.filter(F.col("dbFlags").bitwiseAND(F.lit(PIA_FLAG)) != 0), "hex", "feed: privacy address"),
        (reports.filter(F.col("dbFlags").bitwiseAND(F.lit(LADD_FLAG)) != 0), "hex", "feed: limited display"),
    ]
    found = [rows.select(one_spelling(F.col(name)).alias("address"), F.lit(reason).alias("reason")) for rows, name, reason in named]
    union = found[0].union(found[1]).union(found[2]).union(found[3])
    return union.groupBy("address").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))


def publishable(positions: DataFrame, withheld: DataFrame) -> DataFrame:
    """``positions`` without those of ``withheld`` aircraft, however either spells the address."""
    private = withheld.select("address").withColumnRenamed("address", "_address")
    return positions.withColumn("_address", one_spelling(F.col("icao"))).join(private, "_address", "left_anti").drop("_address")
