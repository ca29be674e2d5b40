"""Loads of files as they land: what a micro-batch takes and writes."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from aerolake.functions import position_id
from aerolake.plans import pipelines as pl
from aerolake.runtime import new_run_dir
from aerolake.streaming import alerts, ingest
from aerolake.streaming.alerts import emergency_summary, stream_emergency_alerts
from aerolake.streaming.sources import LISTING_TASKS, landed_files
from aerolake.streaming.traffic import hourly_traffic_so_far, stream_hourly_traffic

NOON = 1709294400  # 2024-03-01 12:00 UTC


def land(folder, numbers, lat=1.0):
    """Made-up snapshots, one every second, each with the same two aircraft; the second repeats one instant."""
    os.makedirs(f"{folder}/readsb-hist/2024/03/01", exist_ok=True)
    for n in numbers:
        path = f"{folder}/readsb-hist/2024/03/01/{n:06}Z.json"
        with open(path, "w") as out:
            json.dump({"now": NOON + n, "aircraft": [{"hex": "abc123", "lat": lat, "lon": n}, {"hex": "def456", "timestamp": NOON, "lat": n, "lon": 2.0, "emergency": "general"}]}, out)
        os.utime(path, (NOON + n + 1, NOON + n + 1))


def test_small_files_share_a_micro_batch(spark, tmp_path):
    land(tmp_path, range(130))
    out, checkpoint = f"{tmp_path}/traffic", f"{tmp_path}/checkpoint"
    stream_hourly_traffic(spark, landed_files(spark, str(tmp_path)), out, checkpoint)
    assert [tuple(r)[1:] for r in hourly_traffic_so_far(spark, out, checkpoint).collect()] == [(2, 260)]
    taken = [n for n in os.listdir(f"{checkpoint}/sources/0") if not n.startswith(".")]
    assert taken == ["0"]


def test_alerts_of_a_backlog_take_one_micro_batch(spark, tmp_path):
    land(tmp_path, range(130))
    counts, alerts = f"{tmp_path}/counts", f"{tmp_path}/alerts"
    stream_emergency_alerts(spark, landed_files(spark, str(tmp_path)), counts, alerts, f"{tmp_path}/checkpoint")
    assert [(r["hex"], r["first_now"], r["reports"]) for r in emergency_summary(spark, counts).collect()] == [("def456", NOON, 130)]
    assert [r["batch"] for r in spark.read.parquet(alerts).collect()] == [0]
    assert os.listdir(f"{tmp_path}/checkpoint/commits").count("1") == 0


def test_looking_up_the_files_of_a_micro_batch_takes_few_tasks(spark, tmp_path, monkeypatch):
    land(tmp_path, range(130))
    context, stage, runs = spark.sparkContext, alerts.stage, []
    monkeypatch.setattr(alerts, "stage", lambda df, name: runs.append(context.getLocalProperty("spark.jobGroup.id")) or stage(df, name))
    before = spark.conf.get(LISTING_TASKS)
    stream_emergency_alerts(spark, landed_files(spark, str(tmp_path)), f"{tmp_path}/counts", f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(runs[0]) for s in status.getJobInfo(job).stageIds]
    assert 1 < max(s.numTasks for s in stages if s) <= 4 * context.defaultParallelism
    assert spark.conf.get(LISTING_TASKS) == before


def test_ingest_merges_the_positions_table_once_a_run(spark, tmp_path, monkeypatch):
    root = new_run_dir(spark, "stream-test")
    table, merged = f"{root}/served/positions", []
    served = spark.createDataFrame(
        [("def456", float(NOON), 0.0, 0.0, 900.0, 90.0), ("old", NOON - 9.0, 0.0, 0.0, None, None)],
        "icao string, timestamp double, lat double, lon double, altitude_baro double, ground_speed double",
    ).withColumn("id", position_id(F.col("icao"), F.col("timestamp")))
    pl.publish_positions(served, table)
    upsert = ingest.upsert

    def load():
        stream = landed_files(spark, str(tmp_path), max_files_per_trigger=1)
        ingest.incremental_ingest(spark, stream, root, table, f"{root}/checkpoint")

    def stopped(*args, **options):
        raise KeyboardInterrupt

    land(tmp_path, range(3))
    monkeypatch.setattr(ingest, "upsert", stopped)
    with pytest.raises(KeyboardInterrupt):
        load()
    # The upserts of each micro-batch are served although the run was stopped before it merged them.
    assert spark.read.parquet(table).count() == 2
    early = sorted(map(tuple, ingest.current_positions(spark, root, table).collect()))
    assert len(early) == 5

    monkeypatch.setattr(ingest, "upsert", lambda *args, **options: merged.append(1) or upsert(*args, **options))
    load()
    assert sorted(map(tuple, pl.read_positions(spark, table).collect())) == early and merged == [1]
    land(tmp_path, range(3, 6))
    load()
    load()
    assert merged == [1, 1]
    rows = {r["icao"]: r for r in pl.read_positions(spark, table).collect()}
    assert len(rows) == 3 and pl.read_positions(spark, table).count() == 8
    assert (rows["def456"]["lat"], rows["def456"]["altitude_baro"]) == (5.0, 900.0)
    assert spark.read.parquet(f"{root}/silver/positions").count() == 12
