"""Traffic volumes: per hour, per grid cell, per address, per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import DECIMAL_TEXT, decimal_text_to_double, utc_day, utc_hour_start


def hourly_traffic_counts(obs: DataFrame) -> DataFrame:
    """Distinct aircraft, reports and snapshots per UTC hour."""
    rows = obs.filter(F.col("hex").isNotNull() & (F.col("now") > 0))
    return rows.groupBy(utc_hour_start(F.col("now")).alias("hour_start")).agg(
        F.count_distinct("hex").alias("aircraft"),
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("source_file").alias("snapshots"),
    )


def grid_cell(lat, lon):
    return F.floor(lat).cast("long"), F.floor(lon).cast("long")


def grid_traffic_density(obs: DataFrame) -> DataFrame:
    """Reports and distinct aircraft per one-degree cell and UTC hour."""
    rows = obs.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("now") > 0))
    cell_lat, cell_lon = grid_cell(F.col("lat"), F.col("lon"))
    return rows.groupBy(
        utc_hour_start(F.col("now")).alias("hour_start"), cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("hex").alias("aircraft"))


def heavy_hitter_addresses(obs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Addresses holding at least ``min_share`` of all reports with an address.

    The total is a scalar subquery over the per-address counts, computed once.
    """
    rows = obs.filter(F.col("hex").isNotNull())
    per_hex = rows.groupBy("hex").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("source_file").alias("files")
    )
    # Summed from the per-address counts, so the subquery reuses their shuffle.
    total = per_hex.agg(F.sum("reports")).scalar()
    return (
        per_hex.withColumn("share", F.col("reports") / total)
        .filter(F.col("share") >= min_share)
        .select("hex", "reports", "share", "files")
    )


def non_icao_addresses(obs: DataFrame) -> DataFrame:
    """Per '~'-flagged address: reports, first and last snapshot time, and whether the
    same address without '~' also reports.

    One pass groups every address; the twin test is a join between two views of that
    grouped table (one row per address), not of the reports.
    """
    timed_now = F.when(F.col("now").isNotNull() & (F.col("now") != 0), F.col("now"))
    per_hex = obs.filter(F.col("hex").isNotNull()).groupBy("hex").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min(timed_now).alias("first_now"),
        F.max(timed_now).alias("last_now"),
    )
    flagged = per_hex.filter(F.col("hex").startswith("~"))
    twins = per_hex.select(F.concat(F.lit("~"), F.col("hex")).alias("hex"), F.lit(True).alias("icao_twin"))
    return flagged.join(twins, "hex", "left").select(
        "hex", "reports", "first_now", "last_now", F.coalesce("icao_twin", F.lit(False)).alias("icao_twin")
    )


def daily_distinct_aircraft(obs: DataFrame) -> DataFrame:
    """Distinct addresses per UTC day of the snapshot time.

    Counted exactly: (day, hex) pairs are deduplicated map-side, so the shuffle carries
    one row per aircraft-day per task. This meets any relative-error bound, including
    exactness for small days.
    """
    rows = obs.filter(F.col("hex").isNotNull() & F.col("now").isNotNull() & (F.col("now") != 0))
    return rows.groupBy(utc_day(F.col("now")).alias("day")).agg(F.count_distinct("hex").alias("aircraft"))


def altitude_percentiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of numeric altitude per type designator.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; its rank error
    is at most ``reports / accuracy``, and every answer is one of the input values.
    """
    alt = decimal_text_to_double(F.col("alt_baro"))
    rows = obs.filter(F.col("t").isNotNull() & F.col("alt_baro").rlike(DECIMAL_TEXT)).select(
        "t", alt.alias("alt")
    )
    agg = rows.groupBy("t").agg(
        F.count(F.lit(1)).alias("reports"),
        F.percentile_approx("alt", [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select("t", "reports", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def busiest_cells(obs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """One-degree cells holding more than ``min_share`` of all positioned reports.

    The key space is bounded (180 x 360 cells), so counts are exact: a partial count
    per task, one small shuffle, and a scalar total.
    """
    rows = obs.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cell_lat, cell_lon = grid_cell(F.col("lat"), F.col("lon"))
    counts = rows.groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("reports")
    )
    total = counts.agg(F.sum("reports")).scalar()
    return counts.filter(F.col("reports") > total * F.lit(min_share))
