"""Encounters, airframe groups and completed emissions against plain-Python versions."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from aerolake.operators.airframes import airframe_groups
from aerolake.operators.components import components
from aerolake.operators.encounters import close_encounters
from aerolake.operators.fuel_model import FuelModel, complete_emissions, fit_fuel_model
from aerolake.plans import jobs
from bruteforce import table


def arc_km(lat1, lon1, lat2, lon2):
    p1, l1, p2, l2 = map(math.radians, (lat1, lon1, lat2, lon2))
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(a))


def expected_encounters(rows):
    files = collections.defaultdict(set)
    for r in rows:
        if None not in (r["hex"], r["lat"], r["lon"], r["alt_baro"]) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", r["alt_baro"]):
            files[r["source_file"]].add((r["hex"], r["lat"], r["lon"], float(r["alt_baro"])))
    met = collections.defaultdict(list)
    for file, reports in files.items():
        for a, b in itertools.permutations(reports, 2):
            if a[0] < b[0] and (d := arc_km(*a[1:3], *b[1:3])) <= 18.52:
                met["-".join(file.split("/")[-4:-1]), a[0], b[0]].append((round(d, 6), abs(a[3] - b[3]), file))
    return {k: (len({m[2] for m in v}), *min(v)) for k, v in met.items()}


def found_encounters(df):
    return {(str(r["day"]), r["hex_a"], r["hex_b"]): (r["snapshots"], round(r["distance_km"], 6), r["altitude_gap_ft"], r["source_file"]) for r in df.collect()}


def test_encounters_at_poles_and_the_date_line(spark):
    dice = random.Random(4)
    centres = [(89.89, 0), (-89.89, 100), (0, 180), (60, -180), (47, 8)]
    rows = []
    for i in range(500):
        lat, lon = centres[i % 5]
        spread = 180 if abs(lat) > 89 else 0.4
        lon = (lon + dice.uniform(-spread, spread) + 180) % 360 - 180
        alt = dice.choice(["1000", "35000.0", "-25", "ground", None, "n/a"]) if i % 7 == 0 else str(dice.randrange(100))
        rows.append((f"x/2024/03/0{1 + i % 2}/{i % 3}.json", f"{dice.randrange(40):06x}", lat + dice.uniform(-0.1, 0.1), lon, alt))
    rows += rows[:50] + [("x/2024/03/01/0.json", None, 47.0, 8.0, "5"), ("x/2024/03/01/0.json", "000001", None, 8.0, "5")]
    frame = spark.createDataFrame(rows, "source_file string, hex string, lat double, lon double, alt_baro string")
    want = expected_encounters(r.asDict() for r in frame.collect())
    assert len(want) > 100
    assert found_encounters(close_encounters(frame)) == want


def test_encounters_match_python(spark, data_root):
    # The smaller table sets hold no encounter.
    root = f"{data_root}/sf0.1"
    assert found_encounters(jobs.close_encounters(spark, root)) == expected_encounters(table(root, "observations"))


def groups_of(carried):
    """Plain-Python groups from (address, registration or None) pairs."""
    group = {}
    for a, r in carried:
        mine = group.setdefault(("a", a), {("a", a)})
        if r is not None and r.strip():
            other = group.setdefault(("r", r), {("r", r)})
            if other is not mine:
                mine |= other
                for node in other:
                    group[node] = mine
    out = []
    for (kind, a), members in group.items():
        if kind == "a":
            addresses = [n for k, n in members if k == "a"]
            out.append((a, min(addresses, key=str.encode), len(addresses), len(members) - len(addresses)))
    return sorted(out)


def test_airframe_groups_match_python(spark, tables):
    carried = [(r["hex"], r["r"]) for r in table(tables, "observations") if r["hex"] is not None]
    carried += [(r["icao"], r["registration"]) for r in jobs.clean_registry(spark, tables).collect()]
    assert sorted(map(tuple, jobs.airframe_groups(spark, tables).collect())) == groups_of(carried)


def test_long_chains_and_shared_registrations(spark):
    # A chain of 60 addresses, 50 addresses with one registration, and registrations that tell nothing.
    carried = [(f"c{i:03}", f"R{j}") for i in range(60) for j in (i, i + 1)]
    carried += [(f"h{i:03}", "HOT") for i in range(50)] + [("x1", " "), ("x2", " "), ("x3", ""), ("x4", None), ("X4", None), ("h001", "R-H"), ("~c000", "R0")]
    random.Random(2).shuffle(carried)
    seen = spark.createDataFrame(carried[::2] + carried[:9], "hex string, r string")
    registered = spark.createDataFrame(carried[1::2], "icao string, registration string")
    assert sorted(map(tuple, airframe_groups(seen, registered).collect())) == groups_of(carried)
    assert components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_every_aircraft_gets_emissions(spark, tables):
    report = {(r["icao"], r["day"]): r for r in jobs.daily_emissions_report(spark, tables).collect()}
    rows = jobs.complete_fleet_emissions(spark, tables).collect()
    assert {(r["icao"], r["day"]) for r in rows} == set(report) and len(rows) == len(report)
    assert len({(r["icao"], r["galph"], r["estimated"]) for r in rows}) == len({r["icao"] for r in rows})
    for r in rows:
        old = report[r["icao"], r["day"]]
        assert r["hours_flown"] == old["hours_flown"] and r["galph"] > 0
        if r["estimated"]:
            want = r["hours_flown"] * r["galph"] * 3.04 * 3.15 / 907.185
            assert r["co2"] is None if r["hours_flown"] == 0 else r["co2"] == pytest.approx(want, abs=0.006)
        else:
            assert r["co2"] == old["co2"]


def test_fuel_model_learns_from_profiles(spark):
    dice = random.Random(3)
    rows = []
    for i in range(200):
        speed = dice.uniform(80, 500)
        rows.append((f"{i:06x}", 70 * speed, 60 * speed, speed, 0.9 * speed, 0.1, 50.0, None if i % 4 == 0 else speed * speed / 100))
    frame = spark.createDataFrame(rows, "hex string, max_alt double, median_alt double, max_gs double, median_gs double, ground_share double, reports double, galph double")
    fitted = fit_fuel_model(frame, 800.0)
    assert fitted.held_out > 15 and fitted.error < 1.2 < fitted.median_error
    few = fit_fuel_model(frame.withColumn("galph", F.lit(None).cast("double")), 800.0)
    assert (few.model, few.median_rate, few.held_out) == (None, 800.0, 0)
    report = spark.createDataFrame([("000000", 0.5, None), ("000001", 0.0, None)], "icao string, hours_flown double, co2 double").withColumn("day", F.current_date())
    done = {r["icao"]: r for r in complete_emissions(report, frame, FuelModel(None, 100.0, None, None, 0)).collect()}
    assert (done["000000"]["galph"], done["000000"]["co2"], done["000000"]["estimated"]) == (100.0, 0.53, True)
    assert not done["000001"]["estimated"] and done["000001"]["co2"] is None
