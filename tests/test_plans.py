"""Plan shape: column pruning and filter pushdown reach the scan, day filters prune
folders, rates are broadcast, and per-address work reads the reports once."""

from __future__ import annotations

import datetime
import re

from pyspark.sql.classic.dataframe import DataFrame

from aerolake.plans import jobs
from aerolake.runtime import new_run_dir
from aerolake.sinks.tables import read_layer, write_layer


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_emissions_read_only_the_columns_they_use(spark, tables):
    text = formatted(jobs.daily_emissions_report(spark, tables))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    obs = [s for s in schemas if "hex" in s]
    assert obs == ["struct<now:double,hex:string,timestamp:double>"]
    assert "PushedFilters: [IsNotNull(hex)]" in text
    assert "BroadcastHashJoin" in text


def test_day_filter_prunes_partitions(spark):
    root = new_run_dir(spark, "plan-test")
    df = spark.createDataFrame(
        [(1, datetime.date(2023, 11, d)) for d in range(1, 6)], "v int, day date"
    )
    write_layer(df, f"{root}/silver/t")
    picked = read_layer(spark, root, "silver", "t", days=["2023-11-02"])
    assert "PartitionFilters: [isnotnull(day" in formatted(picked)
    assert picked.count() == 1


def test_flight_segments_scan_reports_once(spark, tables, monkeypatch):
    scans = []
    checkpoint = DataFrame.checkpoint

    def watched(df, *args):
        scans.append(len(re.findall(r"^\(\d+\) Scan parquet", formatted(df), re.M)))
        return checkpoint(df, *args)

    monkeypatch.setattr(DataFrame, "checkpoint", watched)
    after = formatted(jobs.flight_segments(spark, tables))
    assert scans == [1] and "Scan parquet" not in after


def test_statistics_stay_in_generated_code(spark, tables):
    text = plan_of(jobs.aircraft_statistics_all(spark, tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_per_day_top_k_is_limited_before_the_shuffle(spark, tables):
    for query in (jobs.top_emitters_by_day, jobs.first_files, jobs.pending_files):
        assert "WindowGroupLimit" in plan_of(query(spark, tables))
