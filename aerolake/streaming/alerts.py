"""Emergency alerts from files as they land: one alert per aircraft, day and code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import utc_day
from aerolake.operators.snapshots import explode_snapshots
from aerolake.sinks.tables import stage, table_exists, write_layer
from aerolake.streaming.sources import drain

ALERT_KEY = ["hex", "day", "emergency"]


def emergency_reports(landed: DataFrame) -> DataFrame:
    reports = explode_snapshots(landed, keep=("path",))
    declared = (
        F.col("hex").isNotNull()
        & (F.col("now") > 0)
        & F.col("emergency").isNotNull()
        & (F.col("emergency") != "none")
    )
    return reports.filter(declared).select("hex", utc_day(F.col("now")).alias("day"), "emergency", "now")


def stream_emergency_alerts(spark: SparkSession, landed: DataFrame, partial_path: str, alerts_path: str, checkpoint: str) -> None:
    """Count emergencies per key as files land, and emit an alert the first time a key appears.

    Each micro-batch writes its own counts under ``partial_path/day=…/batch=<id>``, and alerts for
    keys that no earlier batch has counted under ``alerts_path/batch=<id>``. Only the days that a batch
    touches are read for that, so neither state nor work grows with the length of the stream, and
    a replayed batch rewrites its own folders alone. ``emergency_summary`` adds the counts up.
    """

    def publish(reports: DataFrame, batch_id: int) -> None:
        counted = stage(
            reports.groupBy(*ALERT_KEY).agg(F.min("now").alias("first_now"), F.count(F.lit(1)).alias("reports")), "alerts"
        )
        fresh = counted
        if table_exists(spark, partial_path):
            days = [r["day"] for r in counted.select("day").distinct().collect()]
            earlier = spark.read.parquet(partial_path).filter(F.col("day").isin(days) & (F.col("batch") < batch_id))
            fresh = counted.join(earlier.select(*ALERT_KEY).distinct(), ALERT_KEY, "left_anti")
        numbered = F.lit(batch_id).cast("long")
        write_layer(fresh.withColumn("batch", numbered), alerts_path, "batch")
        write_layer(counted.withColumn("batch", numbered), partial_path, ("day", "batch"))

    drain(spark, emergency_reports(landed).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))


def emergency_summary(spark: SparkSession, partial_path: str) -> DataFrame:
    """Per aircraft, day and code: the first report time and the number of reports so far."""
    schema = "hex string, emergency string, first_now double, reports long, day date, batch long"
    partial = spark.read.schema(schema).parquet(partial_path)
    return partial.groupBy(*ALERT_KEY).agg(F.min("first_now").alias("first_now"), F.sum("reports").alias("reports"))
