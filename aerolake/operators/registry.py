"""Cleaning and versioning the aircraft registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ("registration", "type", "manufacturer", "model", "operator", "owner")


def clean_registry(parsed: DataFrame) -> DataFrame:
    """Named columns per usable line: '~' stripped from the icao, absent values ''."""
    icao = F.btrim(F.col("icao"), F.lit("~"))
    renamed = {
        "registration": "reg",
        "type": "icaotype",
        "manufacturer": "manufacturer",
        "model": "model",
        "operator": "ownop",
        "owner": "owner",
    }
    return parsed.select(
        "load_day",
        "line_no",
        icao.alias("icao"),
        *[F.coalesce(F.col(src), F.lit("")).alias(dst) for dst, src in renamed.items()],
    ).filter(F.col("icao").isNotNull() & (F.col("icao") != ""))


def latest_records(clean: DataFrame, keys=("icao",)) -> DataFrame:
    """Per key, the record of the latest (load_day, line_no), with its load_day.

    A ``max`` over a struct led by the order columns: a partial aggregate, so a key
    repeated across many loads is combined map-side.
    """
    latest = clean.groupBy(*keys).agg(
        F.max(F.struct("load_day", "line_no", *REGISTRY_COLUMNS)).alias("_r")
    )
    extra = [] if "load_day" in keys else ["_r.load_day"]
    return latest.select(*keys, *extra, *[F.col(f"_r.{c}").alias(c) for c in REGISTRY_COLUMNS])


def registry_state(clean: DataFrame) -> DataFrame:
    """The registry after applying every load in order: one row per icao ever loaded."""
    return latest_records(clean).drop("load_day")


def registry_latest(clean: DataFrame) -> DataFrame:
    """One current row per icao with the load it came from; older loads are kept on disk."""
    return latest_records(clean).select("icao", "load_day", *REGISTRY_COLUMNS)


def registry_changes_between_loads(clean: DataFrame) -> DataFrame:
    """Aircraft added, removed or changed between each load and the one before it."""
    per_load = latest_records(clean, keys=("load_day", "icao"))
    # One row per load: small, bounded by the number of loads ever made.
    loads = clean.select("load_day").distinct()
    order = Window.orderBy("load_day")
    next_load = loads.select("load_day", F.lead("load_day").over(order).alias("next_day"))
    later = per_load.select("load_day", "icao", *[F.col(c).alias(f"new_{c}") for c in REGISTRY_COLUMNS])
    earlier = per_load.join(next_load, "load_day").filter(F.col("next_day").isNotNull()).select(
        F.col("next_day").alias("load_day"), "icao", *[F.col(c).alias(f"old_{c}") for c in REGISTRY_COLUMNS]
    )
    first_day = loads.select(F.col("load_day").alias("_d")).agg(F.min("_d")).scalar()
    later = later.filter(F.col("load_day") > first_day)
    both = later.join(earlier, ["load_day", "icao"], "full_outer")
    in_new = F.col("new_registration").isNotNull()
    in_old = F.col("old_registration").isNotNull()
    differing = [F.when(F.col(f"new_{c}") != F.col(f"old_{c}"), F.lit(c)) for c in sorted(REGISTRY_COLUMNS)]
    change = (
        F.when(in_new & ~in_old, F.lit("added"))
        .when(in_old & ~in_new, F.lit("removed"))
        .when(F.concat_ws(",", *differing) != "", F.lit("changed"))
    )
    return (
        both.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(
            "load_day",
            "icao",
            "change",
            F.when(F.col("change") == "changed", F.concat_ws(",", *differing))
            .otherwise(F.lit(""))
            .alias("columns_changed"),
        )
    )


def registry_periods(clean: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The values of every aircraft over time: one row per icao and period, from ``valid_from`` up to,
    but not including, ``valid_to``, which is NULL for the latest period.

    Within a load the last line of an icao counts; an icao missing from a load keeps its values, and a
    load that repeats them starts no period. ``known`` periods are carried on: loads may come
    in any number of calls, in date order, and loading one again changes nothing.
    """
    starts = latest_records(clean, keys=("load_day", "icao")).withColumnRenamed("load_day", "valid_from").withColumn("_known", F.lit(0))
    if known is not None:
        starts = starts.unionByName(known.drop("valid_to").withColumn("_known", F.lit(1)))
        # A load given again replaces what it said before.
        starts = starts.groupBy("icao", "valid_from").agg(F.min(F.struct("_known", *REGISTRY_COLUMNS)).alias("_s")).select(
            "icao", "valid_from", *[f"_s.{c}" for c in REGISTRY_COLUMNS]
        )
    by_day = Window.partitionBy("icao").orderBy("valid_from")
    values = F.struct(*REGISTRY_COLUMNS)
    changed = starts.withColumn("_new", ~F.coalesce(values == F.lag(values).over(by_day), F.lit(False))).filter("_new")
    return changed.select("icao", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), *REGISTRY_COLUMNS)


def registry_details(state: DataFrame) -> DataFrame:
    """Registry rows in the served aircraft layout: owner is the operator, else the owner."""
    def blank_null(c):
        return F.nullif(F.col(c), F.lit(""))

    return state.select(
        "icao",
        blank_null("registration").alias("registration"),
        blank_null("type").alias("type"),
        F.coalesce(blank_null("operator"), blank_null("owner")).alias("owner"),
        blank_null("manufacturer").alias("manufacturer"),
        blank_null("model").alias("model"),
    )
