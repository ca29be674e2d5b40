"""Per-aircraft identity and statistics.

Every aggregate here is partial (combined map-side before the shuffle), so one
address that carries a large share of all reports -- such as a default address
shared by ground vehicles -- is reduced to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import (
    decimal_text_to_double,
    hours_from_positions,
    iso_week_start,
    nan_to_null,
    report_instant,
    utc_day,
)
from aerolake.operators.observations import emergency_flag


def distinct_aircraft(obs: DataFrame) -> DataFrame:
    """Distinct (icao, registration, type) triples, NULLs equal, with report counts."""
    return (
        obs.filter(F.col("hex").isNotNull())
        .groupBy(F.col("hex").alias("icao"), F.col("r").alias("registration"), F.col("t").alias("type"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def first_aircraft(obs: DataFrame) -> DataFrame:
    """One row per icao: registration and type of its first report in file order.

    The first report is the smallest (source_file, pos); its values are kept even when
    NULL. ``min`` over a struct is a partial aggregate, unlike a window.
    """
    first = (
        obs.filter(F.col("hex").isNotNull())
        .groupBy(F.col("hex").alias("icao"))
        .agg(F.min(F.struct("source_file", "pos", "r", "t")).alias("f"))
    )
    return first.select("icao", F.col("f.r").alias("registration"), F.col("f.t").alias("type"))


def _stat_columns():
    return [
        F.max(decimal_text_to_double(F.col("alt_baro"))).alias("max_altitude_baro"),
        F.max(nan_to_null(F.col("gs"))).alias("max_ground_speed"),
        F.max(emergency_flag(F.col("emergency"))).alias("had_emergency"),
    ]


def aircraft_statistics(obs: DataFrame) -> DataFrame:
    """Per icao: top numeric altitude, top ground speed, any emergency."""
    return (
        obs.filter(F.col("hex").isNotNull())
        .groupBy(F.col("hex").alias("icao"))
        .agg(*_stat_columns())
    )


def daily_statistics(obs: DataFrame) -> DataFrame:
    """Per icao and UTC day: the statistics plus hours flown from distinct instants."""
    instant = report_instant(F.col("timestamp"), F.col("now"))
    timed = obs.filter(F.col("hex").isNotNull()).withColumn("instant", instant).filter(
        F.col("instant").isNotNull()
    )
    daily = timed.groupBy(F.col("hex").alias("icao"), utc_day(F.col("instant")).alias("day")).agg(
        *_stat_columns(), F.count_distinct("instant").alias("_n")
    )
    return daily.withColumn("hours_flown", hours_from_positions(F.col("_n"))).drop("_n")


def period_statistics(daily: DataFrame) -> DataFrame:
    """Daily statistics rolled up into ISO weeks (Monday start)."""
    return daily.groupBy("icao", iso_week_start(F.col("day")).alias("week")).agg(
        F.max("max_altitude_baro").alias("max_altitude_baro"),
        F.max("max_ground_speed").alias("max_ground_speed"),
        F.max("had_emergency").alias("had_emergency"),
        F.count(F.lit(1)).alias("days"),
    )


def registration_changes(obs: DataFrame) -> DataFrame:
    """(hex, r, t) combinations of addresses whose registration or type varies."""
    timed = obs.filter(F.col("hex").isNotNull() & F.col("now").isNotNull() & (F.col("now") != 0))
    combos = timed.groupBy("hex", "r", "t").agg(
        F.min("now").alias("first_now"),
        F.max("now").alias("last_now"),
        F.count(F.lit(1)).alias("reports"),
    )
    # Combinations per address are few, so a window over them is small.
    per_hex = Window.partitionBy("hex")
    return (
        combos.withColumn("_nr", F.size(F.collect_set("r").over(per_hex)))
        .withColumn("_nt", F.size(F.collect_set("t").over(per_hex)))
        .filter((F.col("_nr") > 1) | (F.col("_nt") > 1))
        .drop("_nr", "_nt")
    )


def enrich_aircraft(first: DataFrame, registry: DataFrame) -> DataFrame:
    """Seen aircraft with registry details; observed registration and type win.

    ``registry`` is one row per icao with '' for absent values; '' is read as NULL.
    """
    reg = registry.select(
        "icao",
        *[F.nullif(F.col(c), F.lit("")).alias(f"_{c}") for c in (
            "registration", "type", "manufacturer", "model", "operator", "owner",
        )],
    )
    joined = first.join(reg, "icao", "left")
    return joined.select(
        "icao",
        F.coalesce("registration", "_registration").alias("registration"),
        F.coalesce("type", "_type").alias("type"),
        F.coalesce("_operator", "_owner").alias("owner"),
        F.col("_manufacturer").alias("manufacturer"),
        F.col("_model").alias("model"),
    )


def observed_addresses(obs: DataFrame) -> DataFrame:
    """Distinct non-NULL addresses, deduplicated map-side before the shuffle."""
    return obs.select(F.col("hex").alias("icao")).filter(F.col("icao").isNotNull()).distinct()


def seen_aircraft(served: DataFrame, obs: DataFrame) -> DataFrame:
    """Served aircraft rows whose icao occurs as an observed address."""
    return served.join(observed_addresses(obs), "icao", "left_semi")


def unregistered_seen_aircraft(obs: DataFrame, known_icaos: DataFrame) -> DataFrame:
    """Observed addresses that no registry load knows, with report counts."""
    per_hex = (
        obs.filter(F.col("hex").isNotNull())
        .groupBy("hex")
        .agg(F.count(F.lit(1)).alias("reports"), F.max(F.col("t").isNotNull()).alias("has_type"))
    )
    return per_hex.join(known_icaos.select(F.col("icao").alias("hex")).distinct(), "hex", "left_anti")


def aircraft_fuel_rates(served: DataFrame, rates: DataFrame) -> DataFrame:
    """Each served aircraft with its type's fuel rate and whether that rate is usable."""
    r = rates.select(F.col("aircraft_type").alias("_type"), "galph")
    keyed = served.select("icao", "type", F.nullif(F.col("type"), F.lit("")).alias("_type"))
    joined = keyed.join(r, "_type", "left")
    return joined.select(
        "icao", "type", "galph", F.coalesce(F.col("galph") > 0, F.lit(False)).alias("usable")
    )
