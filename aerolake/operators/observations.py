"""Report-level transforms of the silver observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import (
    decimal_text_to_double,
    folder_day,
    nan_to_null,
    position_id,
    report_instant,
    utc_day,
)

# Copies of one report share (source_file, pos); the tables promise that rows equal
# in both are equal in every column, so these two columns identify a report.
REPORT_KEY = ("source_file", "pos")


def resolved_timestamp(obs: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Adds ``timestamp_resolved`` as the history load resolves it.

    The report's own ``timestamp``; else ``now`` if non-null and non-zero; else ``seen``
    when no report of the same file has a timestamp; else NULL. Only the few reports without
    either time meet the list of files that have timestamps; all others are never shuffled.
    """
    instant = report_instant(F.col("timestamp"), F.col("now"))
    timed = obs.filter(instant.isNotNull()).withColumn("timestamp_resolved", instant)
    untimed = obs.filter(instant.isNull())
    files = untimed.select(file_col).distinct()
    with_times = obs.filter(F.col("timestamp").isNotNull()).select(file_col).join(files, file_col, "left_semi").distinct()
    marked = untimed.join(with_times.withColumn("_file_has_ts", F.lit(True)), file_col, "left")
    seen = marked.withColumn("timestamp_resolved", F.when(F.col("_file_has_ts").isNull(), F.col("seen"))).drop("_file_has_ts")
    return timed.unionByName(seen)


def silver_observations(obs: DataFrame) -> DataFrame:
    """Normalised silver rows: icao, resolved timestamp, position id and UTC day."""
    resolved = resolved_timestamp(obs)
    ts = F.col("timestamp_resolved")
    return resolved.select(
        "source_file",
        "pos",
        F.col("hex").alias("icao"),
        ts.alias("timestamp"),
        position_id(F.col("hex"), ts).alias("id"),
        utc_day(ts).alias("day"),
        "r",
        "t",
        "alt_baro",
        "gs",
        "emergency",
        "lat",
        "lon",
    )


def coerce_numeric(obs: DataFrame) -> DataFrame:
    """Barometric altitude as a number; 'ground' and other text become NULL."""
    return obs.select(
        "source_file",
        "pos",
        "alt_baro",
        decimal_text_to_double(F.col("alt_baro")).alias("altitude"),
        nan_to_null(F.col("gs")).alias("gs"),
    )


def emergency_flag(emergency) -> F.Column:
    """A declared emergency: present and not exactly 'none' ('' and 'reserved' count)."""
    return F.coalesce(emergency != "none", F.lit(False))


def emergency_flags(obs: DataFrame) -> DataFrame:
    return obs.select(
        "source_file", "pos", "hex", "emergency", emergency_flag(F.col("emergency")).alias("flag")
    )


def dedup_reports(obs: DataFrame) -> DataFrame:
    """Each report once: copies share (source_file, pos) and are equal in every column.

    Deduplicating on the two key columns hashes two values per row instead of every
    column, including arrays and structs.
    """
    return obs.dropDuplicates(list(REPORT_KEY))


OBSERVATIONS_DEDUP_COLUMNS = (
    "source_file", "pos", "now", "hex", "alt_baro", "gs", "lat", "lon", "timestamp",
)


def observations_dedup(obs: DataFrame) -> DataFrame:
    """The observation history with repeated rows removed, all columns unchanged."""
    return dedup_reports(obs)


def duplicate_reports(obs: DataFrame) -> DataFrame:
    """Per source file with repeats: rows, distinct rows and the number repeated."""
    per_file = obs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("pos").alias("distinct_rows"),
    )
    return per_file.withColumn("repeated", F.col("rows") - F.col("distinct_rows")).filter(
        F.col("repeated") > 0
    )


def union_observation_batches(history: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Union all, by column name; a column missing on one side is NULL."""
    return history.unionByName(new_reports, allowMissingColumns=True)


def with_instant(obs: DataFrame) -> DataFrame:
    """Adds ``instant`` (own timestamp, else non-zero now) and drops rows without one."""
    return obs.withColumn("instant", report_instant(F.col("timestamp"), F.col("now"))).filter(
        F.col("instant").isNotNull()
    )


def daily_counts(obs: DataFrame) -> DataFrame:
    """Timed reports per aircraft and batch day (the file's date folder), as the gold
    load stores them; a NULL-address report is dropped, repeats count."""
    resolved = resolved_timestamp(obs).filter(F.col("hex").isNotNull())
    return resolved.groupBy(F.col("hex").alias("icao"), folder_day(F.col("source_file")).alias("day")).agg(
        F.count("timestamp_resolved").alias("count")
    )
