"""How the fleet changes from one period to the next, from small daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import iso_week_start, report_instant, utc_day

# Sketches keep up to 2**14 hashes: counts of up to so many aircraft are exact, and the
# error of larger ones is about 0.8% of all aircraft compared.
LOG_SIZE = 14


def daily_fleet(obs: DataFrame) -> DataFrame:
    """One row per UTC day: a theta sketch of the addresses that reported on it, of bounded size."""
    timed = obs.filter(F.col("hex").isNotNull()).select("hex", utc_day(report_instant(F.col("timestamp"), F.col("now"))).alias("day"))
    return timed.filter(F.col("day").isNotNull()).groupBy("day").agg(F.theta_sketch_agg("hex", LOG_SIZE).alias("fleet"))


def turnover(before: Column, after: Column) -> dict[str, Column]:
    """Estimated aircraft ``seen`` in a period, ``appeared`` since the one before it, and ``disappeared``.

    Both are sketches over any days; ``before`` may be NULL, a period without reports.
    """
    def gone(a: Column, b: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_difference(a, b))

    return {
        "seen": F.theta_sketch_estimate(after),
        "appeared": F.coalesce(gone(after, before), F.theta_sketch_estimate(after)),
        "disappeared": F.coalesce(gone(before, after), F.lit(0)).cast("long"),
    }


def fleet_turnover(daily: DataFrame) -> DataFrame:
    """Per ISO week with reports, the turnover since the calendar week before, from ``daily_fleet`` rows alone."""
    weeks = daily.groupBy(iso_week_start(F.col("day")).alias("week")).agg(F.theta_union_agg("fleet", LOG_SIZE).alias("fleet"))
    earlier = weeks.select(F.date_add("week", 7).alias("week"), F.col("fleet").alias("before"))
    compared = weeks.join(earlier, "week", "left")
    return compared.select("week", *[c.alias(name) for name, c in turnover(F.col("before"), F.col("fleet")).items()])
