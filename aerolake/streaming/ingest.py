"""Incremental history load: newly landed files -> silver -> served positions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.snapshots import feed_reports
from aerolake.plans.pipelines import POSITION_COLUMNS, POSITION_ORDER, history_positions
from aerolake.sinks.tables import latest_per_key, layer_path, merge_rows, rows_not_in, stage, table_exists, upsert
from aerolake.streaming.sources import drain

#: Reports of a micro-batch that one task writes.
REPORTS_PER_TASK = 200_000
UPDATED = ["icao", "timestamp", "lat", "lon"]


def incremental_ingest(
    spark: SparkSession,
    landed: DataFrame,
    root: str,
    positions_path: str,
    checkpoint: str,
) -> None:
    """Run the history load over a stream of landed files until it is drained.

    Each micro-batch adds its reports to silver under ``day=…/batch=…`` and upserts its positions by
    id: it writes the winning row of each id beside the positions table, where
    ``current_positions`` sees it at once. A batch thus costs as much as its own files, however
    large the tables are, and a replayed batch replaces only its own folders. When the stream is
    drained, the upserts of all its batches are merged into the positions table together.

    Among reports sharing an id the latest (landed_at, path, pos) wins; that order is stored
    with each position, so the result does not depend on batch boundaries or restarts.
    """
    known = {}

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not known:
            known.update({layer: _files_of_others(spark, layer_path(root, layer, "positions"), stream) for layer in _LAYERS})
        reports = feed_reports(batch).persist()
        try:
            _load_reports(reports, root, stream, batch_id, known)
        finally:
            reports.unpersist()

    drain(spark, landed.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint))
    merge_updates(spark, root, positions_path)


# Where the reports of a batch go: with an id, without one, and files that do not parse.
_LAYERS = {
    "silver": "id IS NOT NULL",
    "quarantine": "id IS NULL AND pos IS NOT NULL",
    "rejected": "pos IS NULL",
}


def _files_of_others(spark: SparkSession, path: str, stream: str) -> DataFrame | None:
    """Files that other loads have brought into a table; the stream itself never takes a file twice."""
    if not table_exists(spark, path):
        return None
    others = spark.read.parquet(path).filter(~F.col("batch").startswith(stream)).select("path", "landed_at").distinct()
    return None if others.isEmpty() else stage(others, "known-files")


def _load_reports(reports: DataFrame, root: str, stream: str, batch_id: int, known: dict) -> None:
    counts = reports.agg(*[F.count_if(F.expr(where)).alias(layer) for layer, where in _LAYERS.items()]).first()
    tasks = counts["silver"] // REPORTS_PER_TASK + 1
    writes = []
    for layer, where in _LAYERS.items():
        if counts[layer]:
            rows = reports.filter(where)
            if known[layer] is not None:
                rows = rows_not_in(rows, known[layer], ["path", "landed_at"])
            if layer == "rejected":
                rows = rows.select("path", "landed_at")
            folders, order = (["day", "batch"], ["icao", "timestamp"]) if layer == "silver" else (["batch"], ["path"])
            # Days are dealt to several tasks, and a large day in shares by its first sort column.
            share = F.pmod(F.xxhash64(order[0]), F.lit(tasks))
            rows = rows.withColumn("batch", F.lit(f"{stream}-{batch_id}")).repartition(tasks + 7, folders[0], share)
            rows = rows.sortWithinPartitions(*folders, *order)
            writes.append((rows, layer_path(root, layer, "positions"), folders))
    if counts["silver"]:
        # Dealt by id already, so that the latest row per id needs no further shuffle.
        latest = latest_per_key(history_positions(reports).repartition(tasks, "id"), ["id"], list(POSITION_ORDER))
        numbered = latest.withColumn("stream", F.lit(stream)).withColumn("batch", F.lit(batch_id).cast("long"))
        writes.append((numbered, layer_path(root, "served", "position_updates"), ["stream", "batch"]))
    with ThreadPoolExecutor(len(_LAYERS) + 1) as pool:  # a small batch is mostly planning, so its tables are written side by side
        list(pool.map(lambda write: _replace(*write), writes))


def _replace(rows: DataFrame, path: str, folders: list[str]) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)


def _waiting_updates(spark: SparkSession, root: str) -> DataFrame | None:
    """Upserts of micro-batches that are not merged into the positions table yet."""
    path, merges = layer_path(root, "served", "position_updates"), layer_path(root, "served", "position_merges")
    if not table_exists(spark, path):
        return None
    waiting = spark.read.parquet(path)
    if table_exists(spark, merges):
        for done in spark.read.parquet(merges).groupBy("stream").agg(F.max("batch").alias("batch")).collect():  # a row per stream
            waiting = waiting.filter((F.col("stream") != done["stream"]) | (F.col("batch") > done["batch"]))
    return waiting


def merge_updates(spark: SparkSession, root: str, positions_path: str) -> None:
    """Merge waiting upserts into the positions table; merging them again would change nothing."""
    waiting = _waiting_updates(spark, root)
    if waiting is None or waiting.isEmpty():
        return
    upsert(
        spark, positions_path, waiting.drop("stream", "batch"), keys=["id"], update_cols=UPDATED, order_by=list(POSITION_ORDER), partition_col="day"
    )
    last = waiting.groupBy("stream").agg(F.max("batch").alias("batch"))
    last.coalesce(1).write.mode("append").parquet(layer_path(root, "served", "position_merges"))


def current_positions(spark: SparkSession, root: str, positions_path: str) -> DataFrame:
    """The served positions as of the last micro-batch, whether its upserts are merged already or not."""
    served, waiting = spark.read.parquet(positions_path), _waiting_updates(spark, root)
    if waiting is not None and not waiting.isEmpty():
        latest = latest_per_key(waiting.drop("stream", "batch"), ["id"], list(POSITION_ORDER))
        served = merge_rows(served, latest, ["id"], UPDATED, list(POSITION_ORDER))
    return served.select(*POSITION_COLUMNS)
