"""Simplified tracks: every rule of the result checked report by report."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from aerolake.plans import jobs
from bruteforce import table

RADIUS = 6371.0


def vector(lat, lon):
    p, l = math.radians(lat), math.radians(lon)
    return np.array([math.cos(p) * math.cos(l), math.cos(p) * math.sin(l), math.sin(p)])


def km_off(p, a, b):
    """Distance from the arc a-b, by sampling it ever more finely around its nearest point."""
    angle = math.atan2(np.linalg.norm(np.cross(a, b)), a @ b)
    low, high = 0.0, 1.0
    if angle < 1e-12:
        return RADIUS * 2 * math.asin(min(1, np.linalg.norm(p - a) / 2))
    for _ in range(12):
        ts = np.linspace(low, high, 33)
        arc = (np.sin((1 - ts) * angle)[:, None] * a + np.sin(ts * angle)[:, None] * b) / math.sin(angle)
        chords = np.linalg.norm(arc - p, axis=1)
        best = int(chords.argmin())
        low, high = ts[max(0, best - 1)], ts[min(32, best + 1)]
    return RADIUS * 2 * math.asin(min(1, chords.min() / 2))


def flights(rows):
    """Positions of each flight in order, from plain rows."""
    timed = {}
    for r in {(r["source_file"], r["pos"]): r for r in rows}.values():
        instant = r["timestamp"] if r["timestamp"] is not None else r["now"] or None
        if r["hex"] is not None and instant is not None:
            timed.setdefault(r["hex"], []).append((instant, r["source_file"], r["pos"], r["lat"], r["lon"]))
    out = {}
    for address, reports in timed.items():
        number, last = 0, -math.inf
        for report in sorted(reports, key=lambda x: x[:3]):
            number += report[0] - last > 1800
            last = report[0]
            if report[3] is not None and report[4] is not None:
                out.setdefault((address, number), []).append((report[0], report[3], report[4]))
    return out


def check(found, rows, needless=0):
    tracks, kept = flights(rows), {}
    for r in sorted(found, key=lambda r: r["point_no"]):
        kept.setdefault((r["hex"], r["flight_no"]), []).append((r["point_no"], (r["instant"], r["lat"], r["lon"])))
    assert set(kept) == set(tracks)
    for key, track in tracks.items():
        numbers, points = zip(*kept[key])
        assert list(numbers) == list(range(1, len(points) + 1))
        at, places = -1, []
        for p in points:
            at = track.index(p, at + 1)
            places.append(at)
        # Equal positions at one instant are one place on the map, so the last may be found early.
        assert places[0] == 0 and track[places[-1]] == track[-1]
        v = [vector(*p[1:]) for p in track]
        for a, b in zip(places, places[1:]):
            assert all(km_off(v[i], v[a], v[b]) <= 1 + 1e-6 for i in range(a + 1, b))
        for a, b, c in zip(places, places[1:], places[2:]):
            needless -= not any(km_off(v[i], v[a], v[c]) > 1 - 1e-6 for i in range(a + 1, c))
    assert needless >= 0


def test_tracks_of_given_reports(spark, data_root):
    root = f"{data_root}/sf0.001"
    check(jobs.simplified_tracks(spark, root).collect(), table(root, "observations"))


@pytest.fixture(scope="module")
def made_up():
    """Made-up flights: over a pole, across the date line, circling, standing still, and one jumping about."""
    dice, rows = random.Random(9), []

    def add(address, places):
        for i, (lat, lon) in enumerate(places):
            rows.append((f"x/2024/03/01/{address}-{i:06}.json", 0, address, 1709251200.0 + 5 * i, None, lat, lon))

    add("pole", [(80 + i / 10, 20.0) if i <= 100 else (90 - (i - 100) / 10, -160.0) for i in range(200)])
    add("date", [(10 + i / 200 + dice.uniform(-0.004, 0.004), (175 + i / 20 + 180) % 360 - 180) for i in range(200)])
    add("circle", [(45 + math.sin(i / 20) / 10, 8 + math.cos(i / 20) / 10) for i in range(300)])
    add("still", [(1.0, 2.0)] * 50)
    add("jumps", [(dice.uniform(-80, 80), dice.uniform(-180, 180)) for _ in range(60)])
    add("one", [(5.0, 5.0)])
    add("none", [(None, 5.0)])
    return rows + rows[:40]
