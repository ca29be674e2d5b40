"""Airfields and routes against plain-Python versions."""

from __future__ import annotations

import math
import random
import re

from aerolake.operators.airfields import airfields
from aerolake.plans import jobs
from bruteforce import table
from test_fleet import arc_km


def expected_fields(points):
    """Each point with the smallest point of its field, by walking from point to point."""
    left, out = set(points), {}
    while left:
        field, todo = set(), [left.pop()]
        while todo:
            p = todo.pop()
            field.add(p)
            near = {q for q in left if abs(p[0] - q[0]) < 0.02 and arc_km(*p, *q) <= 2.0}
            left -= near
            todo += near
        out |= dict.fromkeys(field, min(field))
    return out


def test_airfields_of_made_up_points(spark):
    dice = random.Random(11)
    points = [(47.0, 8.0 + i * 0.02) for i in range(40)]  # a chain of points about 1.5 km apart
    for lat, lon in ((89.99, 0), (0, 180), (-45, 170), (51, 0), (52, 0)):
        spread = 180 if lat > 89 else 0.03
        points += [(lat + dice.uniform(-0.009, 0.009), (lon + dice.uniform(-spread, spread) + 180) % 360 - 180) for _ in range(70)]
    points += [(10.0, 10.0), (10.0179, 10.0), (10.0359, 10.0)]  # 1.990 km and 2.002 km apart
    frame = spark.createDataFrame(points + points[:20], "lat double, lon double")
    found = {(r["lat"], r["lon"]): (r["field_lat"], r["field_lon"]) for r in airfields(frame).collect()}
    want = expected_fields(points)
    assert len(set(want.values())) == 8 and found == want
    assert airfields(frame.limit(0)).count() == 0


def expected_routes(rows):
    def decimal(text):
        return text is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text)

    fields = expected_fields({(r["lat"], r["lon"]) for r in rows if r["alt_baro"] == "ground" and None not in (r["lat"], r["lon"])})
    timed = {}
    for r in {(r["source_file"], r["pos"]): r for r in rows}.values():
        instant = r["timestamp"] if r["timestamp"] is not None else r["now"] or None
        if r["hex"] is not None and instant is not None:
            timed.setdefault(r["hex"], []).append(((instant, r["source_file"], r["pos"]), r))
    for address, reports in timed.items():
        flights, last = [], -math.inf
        for at, r in sorted(reports, key=lambda x: x[0]):
            if at[0] - last > 1800:
                flights.append([])
            last = at[0]
            flights[-1].append((at, r))
        for number, flight in enumerate(flights, 1):
            up = [i for i, (_, r) in enumerate(flight) if decimal(r["alt_baro"])]
            ground = [(i, fields[r["lat"], r["lon"]]) for i, (_, r) in enumerate(flight) if (r["lat"], r["lon"]) in fields and r["alt_baro"] == "ground"]
            before = [f for i, f in ground if up and i < up[0]][-1:] or [(None, None)]
            after = [f for i, f in ground if up and i > up[-1]][:1] or [(None, None)]
            yield (address, number, flight[0][0][0], flight[-1][0][0], *before[0], *after[0])


def test_routes_match_python(spark, tables):
    want = sorted(expected_routes(table(tables, "observations")), key=lambda r: r[:2])
    assert any(r[4] is not None for r in want) or any(r[6] is not None for r in want)
    assert sorted(map(tuple, jobs.flight_routes(spark, tables).collect()), key=lambda r: r[:2]) == want
