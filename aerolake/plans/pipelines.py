"""Load pipelines: landed files and dimension feeds into silver, gold and served tables.

Each pipeline is one Spark plan per step with a single write; no file is looped over
on the driver. Running a pipeline twice leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import decimal_text_to_double, folder_day, nan_to_null, utc_day
from aerolake.functions.json_text import is_json_object
from aerolake.operators.emissions import restated_emissions
from aerolake.operators.files import first_files
from aerolake.operators.fuel import clean_fuel_rates
from aerolake.operators.observations import emergency_flag
from aerolake.operators.privacy import publishable
from aerolake.operators.registry import REGISTRY_COLUMNS, clean_registry, registry_periods
from aerolake.operators.snapshots import feed_reports
from aerolake.sinks.tables import (
    fingerprint, latest_per_key, layer_path, read_layer, replace_partition, rows_not_in, stage, table_exists, upsert, write_layer,
)
from aerolake.sources.fuel import read_fuel_rates
from aerolake.sources.registry import read_registry, skipped_line_counts
from aerolake.sources.snapshots import read_headers, read_reports

POSITION_COLUMNS = ["id", "icao", "timestamp", "lat", "lon", "altitude_baro", "ground_speed"]


def write_silver(df: DataFrame, root: str, dataset: str, day_col: str = "day") -> None:
    """Silver rows by day, each day replaced whole; rows without a day are quarantined."""
    rows = stage(df, dataset)
    write_layer(rows.filter(F.col(day_col).isNotNull()), layer_path(root, "silver", dataset), day_col)
    undated = rows.filter(F.col(day_col).isNull()).drop(day_col)
    set_aside(undated, layer_path(root, "quarantine", dataset), tuple(undated.columns))


def set_aside(rows: DataFrame, path: str, keys: tuple[str, ...]) -> None:
    """Add rows to a list of unusable ones, except those whose keys it holds already."""
    if table_exists(rows.sparkSession, path):
        rows = rows_not_in(rows, rows.sparkSession.read.parquet(path), keys)
    batch = fingerprint(rows, *keys)
    if batch:
        write_layer(rows.withColumn("batch", F.lit(batch)), path, "batch")


def write_silver_batch(rows: DataFrame, root: str, dataset: str) -> None:
    """Add the reports of some files, as ``feed_reports`` gives them, to silver under ``day=…/batch=…``.

    The batch is named for its reports: a rerun replaces its own folders and no others.
    Files that another batch has brought already are left out; their reports can only be in
    the days that this batch touches, so no other day is read. Reports without an id go to
    ``quarantine``, and files that do not parse are listed in ``rejected``.
    """
    keys = ("path", "landed_at", "pos")
    set_aside(rows.filter(F.col("pos").isNull()).select("path", "landed_at"), layer_path(root, "rejected", dataset), keys[:2])
    reports = rows.filter(F.col("pos").isNotNull())
    set_aside(reports.filter(F.col("id").isNull()), layer_path(root, "quarantine", dataset), keys)
    dated = reports.filter(F.col("id").isNotNull())
    batch = fingerprint(dated, *keys)
    path = layer_path(root, "silver", dataset)
    if batch and table_exists(rows.sparkSession, path):
        days = [r["day"] for r in dated.select("day").distinct().collect()]
        others = read_layer(rows.sparkSession, root, "silver", dataset, days).filter(F.col("batch") != batch)
        dated = rows_not_in(dated, others.select(*keys[:2]).distinct(), keys[:2])
    if batch:
        write_layer(dated.withColumn("batch", F.lit(batch)), path, ("day", "batch"), sort_by=("icao", "timestamp"))


# ---------------------------------------------------------------------------
# Full refresh of per-day tables from landed files.


def prepare_day_tables(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Aircraft, positions and statistics per date folder, each day replaced whole, even
    by nothing when its files hold no report any more.

    Files that are not one JSON object are listed in ``<root>/rejected/prepare``.
    Returns the statistics table as written.
    """
    read_headers(files).select("path", "status").filter(F.col("status") != "object").write.mode("overwrite").parquet(
        layer_path(root, "rejected", "prepare")
    )
    fields = {
        "hex": "text", "r": "text", "t": "text", "lat": "double", "lon": "double", "alt_baro": "text", "gs": "double", "emergency": "text",
    }
    reports = stage(read_reports(files, ("path",), fields).filter(F.col("hex").isNotNull()).select(
        folder_day(F.col("path")).alias("day"),
        F.col("hex").alias("icao"),
        F.col("r").alias("registration"),
        F.col("t").alias("type"),
        F.col("now").alias("timestamp"),
        "lat",
        "lon",
        "alt_baro",
        "gs",
        "emergency",
    ), "reports")
    aircraft = reports.select("day", "icao", "registration", "type").distinct()
    write_layer(aircraft, layer_path(root, "prepared", "aircraft"), sort_by=("icao",))
    positions = reports.select("day", "icao", "timestamp", "lat", "lon")
    write_layer(positions, layer_path(root, "prepared", "positions"), sort_by=("icao", "timestamp"))
    stats = reports.groupBy("day", "icao").agg(
        F.max(decimal_text_to_double(F.col("alt_baro"))).alias("max_altitude_baro"),
        F.max(nan_to_null(F.col("gs"))).alias("max_ground_speed"),
        F.max(emergency_flag(F.col("emergency"))).alias("had_emergency"),
    )
    write_layer(stats, layer_path(root, "prepared", "statistics"))
    landed = files.select(folder_day(F.col("path")).alias("day")).filter("day is not null").distinct()
    for row in landed.join(reports, "day", "left_anti").collect():  # one row per emptied day
        for name, table in (("aircraft", aircraft), ("positions", positions), ("statistics", stats)):
            replace_partition(table, layer_path(root, "prepared", name), row["day"])
    return spark.read.schema(stats.schema).parquet(layer_path(root, "prepared", "statistics")).select(
        "day", "icao", "max_altitude_baro", "max_ground_speed", "had_emergency"
    )


# ---------------------------------------------------------------------------
# History: every landed file -> silver -> served positions, upserted by id.


def history_positions(silver: DataFrame) -> DataFrame:
    """Position updates from silver reports, with the order that decides repeated ids.

    The feed does not fill altitude and speed: served rows keep theirs, new ones have none."""
    unfilled = [F.lit(None).cast("double").alias(c) for c in ("altitude_baro", "ground_speed")]
    return silver.filter(F.col("id").isNotNull()).select(
        "id", "icao", "timestamp", "lat", "lon", *unfilled, "landed_at", "path", "pos", utc_day(F.col("timestamp")).alias("day")
    )


POSITION_ORDER = ("landed_at", "path", "pos")


def history_ingest(
    spark: SparkSession, files: DataFrame, root: str, positions_path: str, order_by: tuple[str, ...] = POSITION_ORDER
) -> None:
    """Landed files -> silver by day -> upsert into the positions table by id.

    Files are decoded once; silver gains them, with every field, beside those of earlier runs.
    Among reports sharing an id the last by ``order_by`` wins; that order is stored with each
    position, so later runs and batches compare against it.
    """
    load_reports(spark, stage(feed_reports(files), "reports"), root, positions_path, order_by)


def load_reports(spark: SparkSession, reports: DataFrame, root: str, positions_path: str, order_by: tuple[str, ...] = POSITION_ORDER) -> None:
    """Reports of landed files, as ``feed_reports`` gives them, into silver and the positions table."""
    write_silver_batch(reports, root, "positions")
    upsert(
        spark,
        positions_path,
        history_positions(reports),
        keys=["id"],
        update_cols=["icao", "timestamp", "lat", "lon"],
        order_by=list(order_by),
        partition_col="day",
    )


def restate_emissions(
    spark: SparkSession, files: DataFrame, root: str, positions_path: str, types: DataFrame, rates: DataFrame, gold_path: str
) -> DataFrame:
    """Load landed files, and restate hours and CO2 of the aircraft-days that they touch.

    The new figures are merged into the gold table by (icao, day); its other rows stay as they are.
    Returns the figures before and after. Loading the same files again gives no rows.
    """
    reports = stage(feed_reports(files), "reports")
    updates = latest_per_key(history_positions(reports), ["id", "day"], list(POSITION_ORDER))
    days = [r["day"] for r in updates.select("day").distinct().collect()]
    served = spark.read.parquet(positions_path).filter(F.col("day").isin(days))
    figures = stage(restated_emissions(served.drop("day"), updates.drop("day"), types, rates), "restated")
    load_reports(spark, reports, root, positions_path)
    after = figures.select(
        "icao", "day", F.col("positions_after").alias("positions"), F.col("hours_after").alias("hours_flown"), F.col("co2_after").alias("co2")
    )
    upsert(spark, gold_path, after, keys=["icao", "day"], update_cols=["positions", "hours_flown", "co2"], partition_col="day")
    return figures


def publish_positions(served: DataFrame, positions_path: str) -> None:
    """Lay out a served positions table as a day-partitioned Parquet table with the
    columns the history load keeps (position order unknown: NULL)."""
    shaped = served.select(
        *POSITION_COLUMNS,
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("long").alias("pos"),
        utc_day(F.col("timestamp")).alias("day"),
    )
    write_layer(shaped, positions_path)


def publish_public_positions(spark: SparkSession, served: DataFrame, withheld: DataFrame, root: str) -> None:
    """Write the public positions table anew, without ``withheld`` aircraft, so that those that have become private
    are withdrawn; the list of withheld aircraft with their reasons stays outside of it."""
    private = stage(withheld, "withheld-aircraft")
    private.write.mode("overwrite").parquet(layer_path(root, "served", "withheld_aircraft"))
    rows = publishable(served, private).withColumn("day", utc_day(F.col("timestamp")))
    # The whole table is replaced: a day may have lost all its positions.
    rows.repartitionByRange("day", "icao", "timestamp").sortWithinPartitions("day", "icao", "timestamp").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("day").parquet(layer_path(root, "public", "positions"))


def read_positions(spark: SparkSession, positions_path: str) -> DataFrame:
    return spark.read.parquet(positions_path).select(*POSITION_COLUMNS)


# ---------------------------------------------------------------------------
# Gold: the first files of each day -> gold aircraft and observation counts.


def gold_daily_load(
    spark: SparkSession,
    files: DataFrame,
    root: str,
    aircraft_path: str,
    counts_path: str,
    files_per_day: int = 100,
) -> DataFrame:
    """Per day, the first ``files_per_day`` files by name -> silver -> gold -> served.

    A day whose gold aircraft and gold counts both exist is skipped. Files that are
    not one JSON object still use a slot. Reports are timed by ``now`` (0 when
    missing); reports without an address are dropped. Returns the counts of this run.
    """
    batch = first_files(files, files_per_day).select("path", "day")
    gold_aircraft_path = layer_path(root, "gold", "aircraft")
    gold_counts_path = layer_path(root, "gold", "co2")
    if table_exists(spark, gold_aircraft_path) and table_exists(spark, gold_counts_path):
        done = spark.read.parquet(gold_aircraft_path).select("day").distinct().join(
            spark.read.parquet(gold_counts_path).select("day").distinct(), "day"
        )
        batch = batch.join(done, "day", "left_anti")
    chosen = files.join(batch, "path", "inner")
    elements = read_reports(chosen, ("path", "day"), {"hex": "text", "r": "text", "t": "text"})
    reports = elements.filter(F.col("hex").isNotNull()).select(
        "day",
        "path",
        "pos",
        F.col("hex").alias("icao"),
        F.coalesce(F.col("now"), F.lit(0.0)).alias("timestamp"),
        "r",
        "t",
    )
    write_silver(reports, root, "readsb-hist")
    silver = spark.read.parquet(layer_path(root, "silver", "readsb-hist")).join(batch.select("day").distinct(), "day", "left_semi")

    first = silver.groupBy("day", "icao").agg(
        F.min(F.struct(F.substring_index("path", "/", -1).alias("name"), "path", "pos", "r", "t")).alias("f")
    )
    gold_aircraft = first.select("day", "icao", F.col("f.r").alias("registration"), F.col("f.t").alias("type"))
    gold_counts = silver.groupBy("icao", "day").agg(F.count(F.lit(1)).alias("count"))
    write_layer(gold_aircraft, gold_aircraft_path)
    write_layer(gold_counts.select("day", "icao", "count"), gold_counts_path)

    run_days = batch.select("day").distinct()
    aircraft_updates = spark.read.parquet(gold_aircraft_path).join(run_days, "day", "left_semi")
    upsert(
        spark,
        aircraft_path,
        aircraft_updates.select("icao", "registration", "type", F.col("day").alias("_day")),
        keys=["icao"],
        update_cols=["registration", "type"],
        dedup_order=["_day"],
    )
    counts = spark.read.parquet(gold_counts_path).join(run_days, "day", "left_semi")
    upsert(spark, counts_path, counts, keys=["icao", "day"], update_cols=["count"], partition_col="day")
    return counts.select("icao", "day", "count")


# ---------------------------------------------------------------------------
# Dimension feeds.


def registry_load(spark: SparkSession, lines: DataFrame, root: str, registry_path: str) -> DataFrame:
    """Registry lines -> dated silver -> upsert by icao, loads applied in date order.

    Returns the count of read and skipped lines per load, also written beside silver.
    """
    clean = stage(clean_registry(read_registry(lines)), "registry")
    write_silver(clean, root, "aircraft-db", day_col="load_day")
    skipped = skipped_line_counts(lines)
    skipped.write.mode("overwrite").parquet(layer_path(root, "reports", "aircraft-db-skipped"))
    upsert(
        spark,
        registry_path,
        clean.select("icao", *REGISTRY_COLUMNS, "load_day", "line_no"),
        keys=["icao"],
        update_cols=list(REGISTRY_COLUMNS),
        order_by=["load_day", "line_no"],
    )
    return skipped


def registry_periods_load(spark: SparkSession, lines: DataFrame, periods_path: str) -> None:
    """Carry the registry's dated periods on with the loads in ``lines``, whole icaos at a time."""
    clean = stage(clean_registry(read_registry(lines)), "registry")
    if not table_exists(spark, periods_path):
        registry_periods(clean).write.parquet(periods_path)
        return
    known = spark.read.parquet(periods_path)
    named = clean.select("icao").distinct()
    merged = registry_periods(clean, known.join(named, "icao", "left_semi")).unionByName(known.join(named, "icao", "left_anti"))
    stage(merged, "registry-periods").write.mode("overwrite").parquet(periods_path)


class NotAJsonObject(ValueError):
    """A fuel-rate document that is not one JSON object."""


def fuel_rates_load(spark: SparkSession, docs: DataFrame, root: str, rates_path: str) -> None:
    """Fuel documents -> dated silver -> upsert by aircraft type in load order.

    Fails when any document is not one JSON object.
    """
    bad = docs.filter(~is_json_object(F.col("doc"))).select("load_day").limit(1).collect()
    if bad:
        raise NotAJsonObject(f"fuel-rate document of {bad[0]['load_day']} is not a JSON object")
    clean = stage(clean_fuel_rates(read_fuel_rates(docs)), "fuel-rates")
    write_silver(clean, root, "fuel-consumption", day_col="load_day")
    upsert(
        spark,
        rates_path,
        clean.select("aircraft_type", "name", "galph", "category", "source", "load_day"),
        keys=["aircraft_type"],
        update_cols=["name", "galph", "category", "source"],
        order_by=["load_day"],
    )
