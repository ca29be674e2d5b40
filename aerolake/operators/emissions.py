"""Hours flown and CO2 per aircraft and UTC day.

Positions are counted per (icao, day) first -- a partial aggregate -- so the joins
with the aircraft types and the fuel rates see one row per aircraft-day, not one per
position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import co2_when_known, hours_from_positions, month_start, report_instant, utc_day


def hours_flown(positions: DataFrame) -> DataFrame:
    """Per (icao, UTC day): served positions and hours flown at five seconds each."""
    counted = (
        positions.filter(F.col("icao").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("icao", utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("positions"))
    )
    return counted.withColumn("hours_flown", hours_from_positions(F.col("positions")))


def with_co2(hours: DataFrame, types: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``co2`` to (icao, day, hours_flown) rows.

    ``types`` is one row per icao with its type; ``rates`` one row per aircraft type
    (few, so Spark broadcasts them by their size).
    """
    typed = hours.join(types.select("icao", F.col("type").alias("_type")), "icao", "left")
    r = rates.select(F.col("aircraft_type").alias("_type"), F.col("galph").alias("_galph"))
    rated = typed.join(r, "_type", "left")
    co2 = co2_when_known(F.col("hours_flown"), F.col("_type"), F.col("_galph"))
    return rated.withColumn("co2", co2).drop("_type", "_galph")


def aircraft_day_co2(positions: DataFrame, served_aircraft: DataFrame, rates: DataFrame) -> DataFrame:
    """Hours and CO2 for every aircraft-day of the served positions table."""
    return with_co2(hours_flown(positions), served_aircraft, rates).select(
        "icao", "day", "hours_flown", "co2"
    )


def touched_aircraft_days(served: DataFrame, updates: DataFrame) -> DataFrame:
    """(icao, day, added): aircraft-days whose number of positions changes when ``updates``, one
    row per id, are merged into ``served``. An update of a known id takes the place of its old row."""
    replaced = served.join(updates.select("id"), "id", "left_semi")
    moves = updates.select("icao", "timestamp", F.lit(1).alias("n")).union(replaced.select("icao", "timestamp", F.lit(-1)))
    known = moves.filter(F.col("icao").isNotNull() & F.col("timestamp").isNotNull())
    return known.groupBy("icao", utc_day(F.col("timestamp")).alias("day")).agg(F.sum("n").alias("added")).filter("added <> 0")


def restated_emissions(served: DataFrame, updates: DataFrame, types: DataFrame, rates: DataFrame) -> DataFrame:
    """Positions, hours and CO2 of every touched aircraft-day before and after a merge.

    Only positions of touched aircraft-days are counted; the figures after follow from the change.
    """
    touched = touched_aircraft_days(served, updates)
    before = served.withColumn("day", utc_day(F.col("timestamp"))).join(touched.select("icao", "day"), ["icao", "day"], "left_semi")
    counted = touched.join(before.groupBy("icao", "day").agg(F.count(F.lit(1)).alias("n")), ["icao", "day"], "left")
    figures = counted.select("icao", "day", F.coalesce("n", F.lit(0)).alias("positions_before"), "added")
    figures = figures.withColumn("positions_after", F.col("positions_before") + F.col("added")).drop("added")
    for when in ("before", "after"):
        hours = figures.withColumn("hours_flown", hours_from_positions(F.col(f"positions_{when}")))
        figures = with_co2(hours, types, rates).withColumnsRenamed({"hours_flown": f"hours_{when}", "co2": f"co2_{when}"})
    return figures.select(
        "icao", "day", "positions_before", "positions_after", "hours_before", "hours_after", "co2_before", "co2_after"
    )


def observed_hours(obs: DataFrame) -> DataFrame:
    """Per (icao, day) of the observation history: hours from distinct report instants.

    Reports sharing an icao and instant count once, as served positions are keyed by
    both. ``count_distinct`` is planned as two partial aggregates, so a hot address
    is still combined map-side.
    """
    instant = report_instant(F.col("timestamp"), F.col("now"))
    timed = obs.filter(F.col("hex").isNotNull()).select(F.col("hex").alias("icao"), instant.alias("instant"))
    timed = timed.filter(F.col("instant").isNotNull())
    counted = timed.groupBy("icao", utc_day(F.col("instant")).alias("day")).agg(
        F.count_distinct("instant").alias("_n")
    )
    return counted.withColumn("hours_flown", hours_from_positions(F.col("_n"))).drop("_n")


def daily_emissions_report(obs: DataFrame, registry: DataFrame, rates: DataFrame) -> DataFrame:
    """Hours and CO2 per aircraft and UTC day of the history, typed by the registry."""
    types = registry.select("icao", F.nullif(F.col("type"), F.lit("")).alias("type"))
    return with_co2(observed_hours(obs), types, rates).select("icao", "day", "hours_flown", "co2")


def top_emitters_by_day(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest CO2 aircraft of each day; planned as a per-group top-k that
    keeps only ``k`` rows per day in each task before the shuffle."""
    ranked = report.filter(F.col("co2").isNotNull()).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("day").orderBy(F.desc("co2"), F.asc("icao"))),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "day", F.col("rank").cast("long").alias("rank"), "icao", "hours_flown", "co2"
    )


def emissions_by_type_month(report: DataFrame, registry: DataFrame) -> DataFrame:
    """Fleet hours and CO2 per registry type and calendar month."""
    types = registry.select("icao", F.nullif(F.col("type"), F.lit("")).alias("type"))
    joined = report.join(types, "icao", "left")
    return joined.groupBy("type", month_start(F.col("day")).alias("month")).agg(
        F.count_distinct("icao").alias("aircraft"),
        F.sum("hours_flown").alias("hours_flown"),
        F.sum("co2").alias("co2"),
        F.count(F.when(F.col("co2").isNull(), 1)).alias("days_without_co2"),
    )


def emissions_by_operator_month(report: DataFrame, registry: DataFrame) -> DataFrame:
    """Hours and CO2 per registered operator (else owner) and calendar month."""
    operators = registry.select(
        "icao",
        F.coalesce(F.nullif(F.col("operator"), F.lit("")), F.nullif(F.col("owner"), F.lit(""))).alias(
            "operator"
        ),
    )
    joined = report.join(operators, "icao", "left")
    return joined.groupBy("operator", month_start(F.col("day")).alias("month")).agg(
        F.count_distinct("icao").alias("aircraft"),
        F.sum("hours_flown").alias("hours_flown"),
        F.sum("co2").alias("co2"),
    )


def airborne_hours(obs: DataFrame) -> DataFrame:
    """Per (icao, UTC day): hours from all distinct report instants, as the CO2 rule
    counts them, beside hours from instants with an airborne report only (an
    altitude present and not 'ground'). The gap is time on the ground counted as
    flight."""
    instant = report_instant(F.col("timestamp"), F.col("now"))
    timed = obs.filter(F.col("hex").isNotNull()).select(
        F.col("hex").alias("icao"),
        instant.alias("instant"),
        (F.col("alt_baro").isNotNull() & (F.col("alt_baro") != "ground")).alias("up"),
    ).filter(F.col("instant").isNotNull())
    instants = timed.groupBy("icao", "instant").agg(F.max("up").alias("up"))
    counted = instants.groupBy("icao", utc_day(F.col("instant")).alias("day")).agg(
        F.count(F.lit(1)).alias("_all"), F.count(F.when(F.col("up"), 1)).alias("_up")
    )
    return counted.select(
        "icao",
        "day",
        hours_from_positions(F.col("_all")).alias("hours_flown"),
        hours_from_positions(F.col("_up")).alias("airborne_hours"),
    )
