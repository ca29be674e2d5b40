"""Table writers on small made-up tables: upsert, write-if-absent, partition replace."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerolake.runtime import new_run_dir
from aerolake.sinks import tables as st
from aerolake.sinks.csv import read_csv_table, write_csv_table

SCHEMA = "id string, v string, keep string, rank bigint, day date"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("day", F.col("day").cast("date"))


def rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("id", "v", "keep", "rank", F.col("day").cast("string")).collect())


@pytest.fixture
def target(spark):
    import datetime

    d1, d2 = datetime.date(2023, 11, 1), datetime.date(2023, 11, 2)
    path = new_run_dir(spark, "sink-test") + "/t"
    st.write_layer(frame(spark, [("a", "old", "ka", None, d1), ("b", "old", "kb", None, d1), ("c", "old", "kc", None, d2)]), path)
    return path, d1, d2


def test_upsert_inserts_updates_and_keeps_other_columns(spark, target):
    path, d1, d2 = target
    updates = spark.createDataFrame(
        [("a", None, 1, d1), ("a", "new2", 2, d1), ("d", "new", 1, d2)], "id string, v string, rank bigint, day date"
    )
    st.upsert(spark, path, updates, keys=["id"], update_cols=["v"], order_by=["rank"], partition_col="day")
    assert rows(spark, path) == [
        ("a", "new2", "ka", 2, "2023-11-01"),
        ("b", "old", "kb", None, "2023-11-01"),
        ("c", "old", "kc", None, "2023-11-02"),
        ("d", "new", None, 1, "2023-11-02"),
    ]
    # A replay and an older update change nothing; a NULL update still overwrites.
    st.upsert(spark, path, updates, keys=["id"], update_cols=["v"], order_by=["rank"], partition_col="day")
    older = spark.createDataFrame([("a", "stale", 1, d1)], "id string, v string, rank bigint, day date")
    st.upsert(spark, path, older, keys=["id"], update_cols=["v"], order_by=["rank"], partition_col="day")
    assert rows(spark, path)[0] == ("a", "new2", "ka", 2, "2023-11-01")
    to_null = spark.createDataFrame([("b", None, 5, d1)], "id string, v string, rank bigint, day date")
    st.upsert(spark, path, to_null, keys=["id"], update_cols=["v"], order_by=["rank"], partition_col="day")
    assert rows(spark, path)[1] == ("b", None, "kb", 5, "2023-11-01")


def test_upsert_empty_batch_changes_nothing(spark, target):
    path, d1, d2 = target
    before = rows(spark, path)
    empty = spark.createDataFrame([], "id string, v string, rank bigint, day date")
    st.upsert(spark, path, empty, keys=["id"], update_cols=["v"], order_by=["rank"], partition_col="day")
    assert rows(spark, path) == before


def test_unpartitioned_upsert_and_insert_missing(spark):
    path = new_run_dir(spark, "sink-test") + "/u"
    base = spark.createDataFrame([("a", "1", "x"), ("b", "2", "y")], "id string, v string, other string")
    base.write.parquet(path)
    st.upsert(spark, path, spark.createDataFrame([("b", "3"), ("c", "4")], "id string, v string"), keys=["id"], update_cols=["v"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("a", "1", "x"), ("b", "3", "y"), ("c", "4", None)]
    merged = st.insert_missing(base, spark.createDataFrame([("b", "9", "z"), ("c", "5", "w"), ("c", "6", "w")], base.schema), ["id"])
    assert sorted(r["id"] for r in merged.collect()) == ["a", "b", "c"]
    assert merged.filter("id = 'b'").first()["v"] == "2"


def test_write_if_absent_and_replace_partition(spark, target):
    path, d1, d2 = target
    import datetime

    d3 = datetime.date(2023, 11, 3)
    fresh = frame(spark, [("x", "n", None, None, d2), ("y", "n", None, None, d3)])
    st.write_if_absent(fresh, path)
    st.write_if_absent(fresh, path)
    assert [r[0] for r in rows(spark, path)] == ["a", "b", "c", "y"]
    st.replace_partition(frame(spark, [("z", "r", None, None, d1)]), path, "2023-11-01")
    assert [r[0] for r in rows(spark, path)] == ["c", "y", "z"]
    st.replace_partition(frame(spark, [("z", "r", None, None, d1)]).limit(0), path, "2023-11-01")
    assert [r[0] for r in rows(spark, path)] == ["c", "y"]


def test_csv_round_trip_keeps_nulls_and_spaces(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("icao", T.StringType()), T.StructField("x", T.DoubleType()), T.StructField("b", T.BooleanType())])
    df = spark.createDataFrame([("b1 ", None, True), ("a1", 1698796800.05, None), (" c", -1.5, False)], schema)
    path = new_run_dir(spark, "csv-test")
    write_csv_table(df, path, ["icao"])
    back = read_csv_table(spark, path, schema).collect()
    assert [tuple(r) for r in back] == sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_conform_columns(spark):
    df = spark.createDataFrame([("a", float("nan"), 1.0, "x")], "icao string, lat double, lon double, extra string")
    out = st.conform_columns(df, ["icao", "lat", "lon", "registration"], ["icao"])
    assert out.columns == ["icao", "lat", "lon"]
    assert tuple(out.first()) == ("a", None, 1.0)
    assert st.conform_columns(df.drop("icao"), ["icao"], ["icao"]) is None
    with pytest.raises(st.MissingKeyColumn):
        st.conform_columns(df.drop("icao"), ["icao"], ["icao"], on_missing="raise")


def test_partitioned_csv_files_concatenate_sorted(spark):
    import glob
    import os

    df = spark.range(0, 3000).select(
        (F.col("id") % 3).cast("string").alias("day"),
        F.format_string("%06x", (F.col("id") * 7919) % 3000).alias("icao"),
    ).repartition(6)
    path = new_run_dir(spark, "csv-test")
    write_csv_table(df, path, ["icao"], partition_by="day")
    local = path.replace("file:", "")
    folders = sorted(glob.glob(os.path.join(local, "day=*")))
    assert len(folders) == 3
    for folder in folders:
        lines = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
            lines += [line.strip() for line in open(part)][1:]
        assert lines == sorted(lines) and len(lines) == 1000
