"""Distinct aircraft per UTC hour from files as they land, with a lateness bound."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from aerolake.functions import utc_hour_start
from aerolake.operators.snapshots import explode_snapshots
from aerolake.streaming.sources import drain

HOUR_SCHEMA = "hour_start timestamp, bucket long, aircraft long, reports long"

# An hour's addresses are dealt to this many groups, whose counts add up.
BUCKETS = 32
_STATE_SCHEMA = "hexes array<string>, reports long"


def hourly_reports(landed: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Reports of landed files that count for their hour: address present, ``now > 0``,
    and the file landed no later than ``lateness_hours`` after the hour closed."""
    reports = explode_snapshots(landed, keep=("path", "landed_at"))
    hour = utc_hour_start(F.col("now"))
    deadline = hour + F.expr(f"INTERVAL {1 + lateness_hours} HOURS")
    return (
        reports.filter(F.col("hex").isNotNull() & (F.col("now") > 0))
        .select(hour.alias("hour_start"), "hex", "landed_at")
        .filter(F.col("landed_at") <= deadline)
    )


def stream_hourly_traffic(
    spark: SparkSession,
    landed: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness_hours: int = 2,
) -> None:
    """Append each hour's distinct aircraft and reports to ``out_path`` once final.

    The watermark is ``lateness_hours`` on ``landed_at``: an hour is final when the
    watermark passes its end, i.e. once files landing more than ``lateness_hours``
    after it closed are arriving. State holds only the open hours, in groups of addresses; each
    group appends a row, and ``hourly_traffic_so_far`` adds them up.
    """
    # Defined here so that executors unpickle it without importing this package.
    def _count_hour(key, batches, state):
        """Keeps the distinct addresses and report count of one bucket of an open hour; emits them
        once the watermark passes its end (then no counting file can still arrive)."""
        import pandas as pd

        if state.hasTimedOut:
            hexes, reports = state.get
            state.remove()
            yield pd.DataFrame({"hour_start": [key[0]], "bucket": [key[1]], "aircraft": [len(hexes)], "reports": [reports]})
            return
        hexes, reports = state.get if state.exists else ([], 0)
        seen = set(hexes)
        for pdf in batches:
            seen.update(pdf["hex"].tolist())
            reports += len(pdf)
        state.update((sorted(seen), reports))
        hour_end_ms = int(pd.Timestamp(key[0]).timestamp() * 1000) + 3_600_000
        state.setTimeoutTimestamp(max(hour_end_ms, state.getCurrentWatermarkMs() + 1))

    rows = hourly_reports(landed, lateness_hours).withWatermark("landed_at", f"{lateness_hours} hours")
    hours = rows.withColumn("bucket", F.pmod(F.xxhash64("hex"), F.lit(BUCKETS))).groupBy("hour_start", "bucket").applyInPandasWithState(
        _count_hour, HOUR_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    drain(spark, hours.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint), out_path)


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Hours still open in the query's state (not yet final), read from the state store;
    none when no batch has been committed yet."""
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return spark.createDataFrame([], HOUR_SCHEMA)
    return state.select(
        F.col("key.hour_start").alias("hour_start"),
        F.col("key.bucket").alias("bucket"),
        F.size("value.groupState.hexes").cast("long").alias("aircraft"),
        F.col("value.groupState.reports").cast("long").alias("reports"),
    )


def hourly_traffic_so_far(spark: SparkSession, out_path: str, checkpoint: str) -> DataFrame:
    """Final hours appended so far plus the open hours of the state store."""
    final = spark.read.schema(HOUR_SCHEMA).parquet(out_path)
    hours = final.unionByName(open_hours(spark, checkpoint)).groupBy("hour_start")
    return hours.agg(F.sum("aircraft").alias("aircraft"), F.sum("reports").alias("reports"))
