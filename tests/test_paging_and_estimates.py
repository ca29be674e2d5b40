"""Global ranks and pages, and the bounds promised by the estimating queries."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from aerolake.operators.paging import global_rank, page_requests
from aerolake.plans import jobs
from bruteforce import table

DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def test_global_rank_is_the_sorted_position(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), F.col("id").alias("v")).repartition(7)
    ranked = global_rank(df, [F.asc("k")]).collect()
    assert sorted((r["rank"], r["k"]) for r in ranked) == [(i + 1, i) for i in range(5000)]


def test_pages_concatenate_to_the_list(spark, tables):
    # Made-up requests: page through the served list 7 rows at a time.
    n = spark.read.parquet(f"{tables}/served_aircraft.parquet").count()
    reqs = spark.createDataFrame([(i, 7, i) for i in range(n // 7 + 2)], "request_id long, num_results long, page long")
    ranks = sorted(r["rank"] for r in page_requests(reqs, n).collect())
    assert ranks == list(range(1, n + 1))


def test_list_pages_follow_icao_order(spark, tables):
    rows = jobs.aircraft_list_pages(spark, tables).collect()
    served = sorted(table(tables, "served_aircraft"), key=lambda r: r["icao"].encode())
    for r in rows:
        assert served[r["rank"] - 1]["icao"] == r["icao"]


def test_percentiles_within_one_percent_of_rank(spark, tables):
    alts = {}
    for r in table(tables, "observations"):
        if r["t"] is not None and r["alt_baro"] is not None and DECIMAL.match(r["alt_baro"]):
            alts.setdefault(r["t"], []).append(float(r["alt_baro"]))
    for r in jobs.approx_altitude_percentiles(spark, tables).collect():
        values = sorted(alts[r["t"]])
        assert r["reports"] == len(values)
        for p, q in ((r["p50"], 0.5), (r["p90"], 0.9)):
            assert p in values
            lo = sum(v < p for v in values)
            hi = sum(v <= p for v in values)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_busiest_cells_bounds(spark, tables):


    counts, total = {}, 0
    for r in table(tables, "observations"):
        if r["lat"] is not None and r["lon"] is not None:
            key = (math.floor(r["lat"]), math.floor(r["lon"]))
            counts[key] = counts.get(key, 0) + 1
            total += 1
    got = {(r["cell_lat"], r["cell_lon"]): r["reports"] for r in jobs.approx_busiest_cells(spark, tables).collect()}
    assert all(k in got for k, n in counts.items() if n > 0.005 * total)
    assert all(counts[k] >= 0.0025 * total and counts[k] <= n <= counts[k] + 0.0025 * total for k, n in got.items())


def test_daily_distinct_is_exact(spark, tables):
    import datetime

    days = {}
    for r in table(tables, "observations"):
        if r["hex"] is not None and r["now"] not in (None, 0.0):
            day = (datetime.date(1970, 1, 1) + datetime.timedelta(days=math.floor(r["now"] / 86400))).isoformat()
            days.setdefault(day, set()).add(r["hex"])
    got = {str(r["day"]): r["aircraft"] for r in jobs.approx_daily_distinct_aircraft(spark, tables).collect()}
    assert got == {d: len(s) for d, s in days.items()}




def test_paginate_single_list(spark):
    import pytest

    from aerolake.operators.paging import paginate

    df = spark.createDataFrame([(f"{i:06x}",) for i in (5, 1, 4, 2, 3)], "icao string")
    assert [r[0] for r in paginate(df, ["icao"], 2, 1).collect()] == ["000003", "000004"]
    assert paginate(df, ["icao"], 2, 5).count() == 0
    assert paginate(df, ["icao"], 0, 0).count() == 0
    with pytest.raises(ValueError):
        paginate(df, ["icao"], -1, 0)
