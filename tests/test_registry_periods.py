"""Dated registry periods against a plain-Python version, loaded at once and load by load."""

from __future__ import annotations

import datetime
import json

from aerolake.operators.registry import REGISTRY_COLUMNS
from aerolake.plans import jobs
from aerolake.plans import pipelines as pl
from aerolake.runtime import new_run_dir


def expected(clean):
    """Periods from cleaned registry rows, in date order."""
    latest = {}
    for r in sorted(clean, key=lambda r: (r["load_day"], r["line_no"])):
        latest[r["icao"], r["load_day"]] = tuple(r[c] for c in REGISTRY_COLUMNS)
    periods: dict = {}
    for (icao, day), values in sorted(latest.items()):
        own = periods.setdefault(icao, [])
        if not own or own[-1][1] != values:
            own.append((day, values))
    return sorted(
        (icao, day, own[i + 1][0] if i + 1 < len(own) else None, *values)
        for icao, own in periods.items() for i, (day, values) in enumerate(own)
    )


def in_order(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def test_periods_match_python_and_end_in_the_current_registry(spark, tables):
    periods = jobs.registry_periods(spark, tables)
    assert in_order(periods) == expected(jobs.clean_registry(spark, tables).collect())
    current = periods.filter("valid_to IS NULL").select("icao", *REGISTRY_COLUMNS)
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, jobs.registry_load(spark, tables).collect()))


def test_loads_one_by_one_and_repeated(spark):
    # Made-up owners: the second load repeats the first, the third changes it, the fourth goes back.
    days = [datetime.date(2024, m, 1) for m in (1, 2, 3, 4)]
    owners = {"a00001": ["Ann", "Ann", "Bo", "Ann"], "a00002": [None, "Cy", None, "Cy"], "a00003": ["", "Di", "Di", ""]}
    lines = [
        (day, i, json.dumps({"icao": icao, "ownop": own[k]}))
        for k, day in enumerate(days) for i, (icao, own) in enumerate(owners.items()) if own[k] is not None
    ]
    lines.append((days[2], 9, json.dumps({"icao": "a00001", "ownop": "Bea"})))  # the last line of a load counts
    frame = spark.createDataFrame(lines, "load_day date, line_no long, line string").cache()
    step, whole = (f"{new_run_dir(spark, 'periods-test')}/periods" for _ in range(2))
    pl.registry_periods_load(spark, frame, whole)
    for day in (days[0], days[1], days[1], days[2], days[3], days[0], days[2]):
        pl.registry_periods_load(spark, frame.filter(frame.load_day == day), step)
    found = in_order(spark.read.parquet(step))
    assert found == in_order(spark.read.parquet(whole))
    named = [(r[0], str(r[1])[5:7], r[2] and str(r[2])[5:7], r[7]) for r in found]
    assert named == [
        ("a00001", "01", "03", "Ann"), ("a00001", "03", "04", "Bea"), ("a00001", "04", None, "Ann"),
        ("a00002", "02", None, "Cy"), ("a00003", "01", "02", ""), ("a00003", "02", "04", "Di"), ("a00003", "04", None, ""),
    ]
