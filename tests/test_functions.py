"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from aerolake.functions import (
    co2_when_known,
    decimal_text_to_double,
    hours_from_positions,
    parse_day_text,
    position_id,
    resolve_href,
    round2,
    shortest_decimal_text,
    slot_file_name,
    utc_day,
)
from aerolake.functions.json_text import is_json_array, is_json_object


def one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_hours_round_by_binary_value(spark):
    # 54 rows are 0.075 h in decimal but just below it in binary, so 0.07.
    counts = [0, 1, 3, 4, 18, 54, 90, 720, 17280]
    got = one_col(spark, counts, "bigint").select(hours_from_positions(F.col("v"))).collect()
    assert [r[0] for r in got] == [round(n * 5 / 3600, 2) for n in counts]
    assert [r[0] for r in got][:7] == [0.0, 0.0, 0.0, 0.01, 0.03, 0.07, 0.12]


def test_round2_matches_python_for_all_day_counts(spark):
    df = spark.range(0, 17281).select((F.col("id") * 5 / 3600).alias("x"))
    got = df.select("x", round2(F.col("x")).alias("r")).collect()
    assert all(r["r"] == round(r["x"], 2) for r in got)


def test_co2_for_the_720_row_day(spark):
    # One hour at 503 gallons per hour is 5.31 short tons of CO2.
    df = spark.createDataFrame([(1.0, "GLF6", 503.0)], "h double, t string, g double")
    assert df.select(co2_when_known(F.col("h"), F.col("t"), F.col("g"))).first()[0] == 5.31


@pytest.mark.parametrize(
    "hours,type_,galph",
    [(0.0, "GLF6", 503.0), (1.0, None, 503.0), (1.0, "", 503.0), (1.0, "GLF6", None), (1.0, "GLF6", 0.0), (1.0, "GLF6", -5.0)],
)
def test_co2_is_null_without_hours_type_or_rate(spark, hours, type_, galph):
    df = spark.createDataFrame([(hours, type_, galph)], "h double, t string, g double")
    assert df.select(co2_when_known(F.col("h"), F.col("t"), F.col("g"))).first()[0] is None


def test_decimal_text(spark):
    values = ["35000", "35000.0", "-125", "+7", "ground", "", "12d", " 100", "NaN", "1e3", "5.", ".5", None]
    got = [r[0] for r in one_col(spark, values, "string").select(decimal_text_to_double(F.col("v"))).collect()]
    assert got == [35000.0, 35000.0, -125.0, 7.0, None, None, None, None, None, None, None, None, None]


def test_shortest_decimal_text_round_trips(spark):
    values = [1698796800.05, 1698796805.0, 0.1 + 0.2, 5.9, 1.3, 1700956300.85, 452.3, 12.0, 1698796800.123456]
    got = [r[0] for r in one_col(spark, values, "double").select(shortest_decimal_text(F.col("v"))).collect()]
    assert got == [repr(v) for v in values]


def test_position_id_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("abc123", 1698796800.05), (None, 1.0), ("abc123", None)], "i string, t double")
    got = [r[0] for r in df.select(position_id(F.col("i"), F.col("t"))).collect()]
    assert got == ["abc123_1698796800.05", None, None]


def test_day_text(spark):
    values = ["2023-11-05", "2023-11-5", "2023-1-05", "20231105", "2023-11-31", "2023-02-29", "2024-02-29", "", None]
    got = [r[0] for r in one_col(spark, values, "string").select(parse_day_text(F.col("v")).cast("string")).collect()]
    assert got == ["2023-11-05", "2023-11-05", "2023-01-05", None, None, None, "2024-02-29", None, None]


def test_utc_day_half_open(spark):
    midnight = 1698796800.0  # 2023-11-01T00:00:00Z
    values = [midnight - 0.01, midnight, midnight + 86399.99, midnight + 86400]
    got = [r[0] for r in one_col(spark, values, "double").select(utc_day(F.col("v")).cast("string")).collect()]
    assert got == ["2023-10-31", "2023-11-01", "2023-11-01", "2023-11-02"]


def test_slot_names(spark):
    got = [r[0] for r in spark.range(0, 721).select(slot_file_name(F.col("id"))).collect()]
    assert got[0] == "000000Z.json.gz" and got[11] == "000055Z.json.gz" and got[12] == "000100Z.json.gz"
    assert got[719] == "005955Z.json.gz" and got[720] == "010000Z.json.gz"


def test_resolve_href_like_urljoin(spark):
    page = "https://host.example/data/readsb-hist/2023/11/01/index.html?shard=00&page=0"
    hrefs = [
        "000000Z.json.gz",
        "./000005Z.json.gz",
        "../02/000010Z.json.gz",
        "../../11/03/a.json.gz",
        "/data/readsb-hist/2023/11/04/b.json.gz",
        "https://mirror.example/x/c.json.gz",
        "//cdn.example/d.json.gz",
        "sub/./e.json.gz",
    ]
    df = spark.createDataFrame([(page, h) for h in hrefs], "p string, h string")
    got = [r[0] for r in df.select(resolve_href(F.col("p"), F.col("h"))).collect()]
    assert got == [urljoin(page, h) for h in hrefs]


def test_json_text_is_one_whole_value(spark):
    objects = ["{}", ' {"a": [1]} \n']
    others = ["[]", "", " ", "1", "{} {}", "{},{}", "{} junk", "{}]", "{}] [1", "{},1] junk", '{"a": 1', None]
    rows = spark.createDataFrame([(t,) for t in objects + others], "t string")
    assert [r[0] for r in rows.filter(is_json_object(rows.t)).collect()] == objects
    rows = spark.createDataFrame([(t,) for t in ["[]", "[1, {}]", "[] x", "[1],[2]", "{}"]], "t string")
    assert [r[0] for r in rows.filter(is_json_array(rows.t)).collect()] == ["[]", "[1, {}]"]
