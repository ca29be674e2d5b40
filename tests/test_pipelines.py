"""Loads against plain-Python versions of their rules, and their rerun behaviour."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from aerolake.plans import jobs
from aerolake.plans import pipelines as pl
from aerolake.runtime import new_run_dir
from aerolake.sinks.tables import layer_path
from aerolake.sources import tables as tb
from bruteforce import decode, elements, folder_day, number, table, text


def test_history_ingest_matches_python(spark, tables):
    served = {r["id"]: dict(r) for r in table(tables, "served_positions")}
    best = {}
    files = table(tables, "snapshot_files")
    for f in files:
        status, doc = decode(f["content"])
        items = elements(status, doc, bare_arrays=True)
        has_ts = any(isinstance(e, dict) and number(e.get("timestamp")) is not None for e in items)
        now = number(doc.get("now")) if status == "object" else None
        for pos, el in enumerate(items):
            el = el if isinstance(el, dict) else {}
            ts = number(el.get("timestamp"))
            if ts is None and now not in (None, 0.0):
                ts = now
            if ts is None and not has_ts:
                ts = number(el.get("seen"))
            icao = text(el.get("hex"))
            if icao is None or ts is None:
                continue
            key = (f["landed_at"], f["path"], pos)
            ident = f"{icao}_{ts!r}"
            if ident not in best or key > best[ident][0]:
                best[ident] = (key, (icao, ts, number(el.get("lat")), number(el.get("lon"))))
    for ident, (_, (icao, ts, lat, lon)) in best.items():
        old = served.get(ident, {})
        served[ident] = {"id": ident, "icao": icao, "timestamp": ts, "lat": lat, "lon": lon,
                         "altitude_baro": old.get("altitude_baro"), "ground_speed": old.get("ground_speed")}
    want = sorted(tuple(r[c] for c in pl.POSITION_COLUMNS) for r in served.values())
    got = sorted(tuple(r) for r in jobs.history_ingest(spark, tables).collect())
    assert got == want


def test_gold_daily_load_matches_python_and_reruns(spark, tables):
    files = sorted(table(tables, "snapshot_files"), key=lambda f: (folder_day(f["path"]), f["path"].rsplit("/", 1)[-1], f["path"]))
    taken, counts = {}, {}
    for f in files:
        day = folder_day(f["path"])
        taken[day] = taken.get(day, 0) + 1
        if taken[day] > 100:
            continue
        status, doc = decode(f["content"])
        for el in elements(status, doc):
            if isinstance(el, dict) and el.get("hex") is not None:
                counts[(text(el["hex"]), day)] = counts.get((text(el["hex"]), day), 0) + 1
    out = new_run_dir(spark, "gold-test")
    aircraft, co2 = layer_path(out, "served", "aircraft"), layer_path(out, "served", "aircraft_co2")
    tb.served_aircraft(spark, tables).write.parquet(aircraft)
    for _ in range(2):  # the second run finds both gold outputs and skips every day
        pl.gold_daily_load(spark, tb.snapshot_files(spark, tables), out, aircraft, co2)
        got = sorted((r["icao"], str(r["day"]), r["count"]) for r in spark.read.parquet(co2).collect())
        assert got == sorted((i, d, n) for (i, d), n in counts.items())
    after = {r["icao"]: r for r in spark.read.parquet(aircraft).collect()}
    assert len(after) == spark.read.parquet(aircraft).count()
    for before in table(tables, "served_aircraft"):
        kept = after[before["icao"]]
        assert (kept["owner"], kept["manufacturer"], kept["model"]) == (
            before["owner"], before["manufacturer"], before["model"])


def test_prepare_day_tables_statistics(spark, tables):
    stats = {}
    for f in table(tables, "snapshot_files"):
        status, doc = decode(f["content"])
        if status != "object":
            continue
        for el in elements(status, doc):
            if not isinstance(el, dict) or el.get("hex") is None:
                continue
            key = (folder_day(f["path"]), text(el["hex"]))
            s = stats.setdefault(key, [None, None, False])
            alt = el.get("alt_baro")
            alt = float(alt) if number(alt) is not None else None
            gs = number(el.get("gs"))
            s[0] = alt if s[0] is None or (alt is not None and alt > s[0]) else s[0]
            s[1] = gs if s[1] is None or (gs is not None and gs > s[1]) else s[1]
            s[2] = s[2] or (el.get("emergency") is not None and el.get("emergency") != "none")
    got = sorted((str(r[0]), r[1], r[2], r[3], r[4]) for r in jobs.prepare_day_tables(spark, tables).collect())
    assert got == sorted((d, i, *v) for (d, i), v in stats.items())


def test_registry_load_rerun_changes_nothing(spark, tables):
    out = new_run_dir(spark, "registry-test")
    path = layer_path(out, "served", "registry")
    lines = tb.registry_lines(spark, tables)
    skipped = pl.registry_load(spark, lines, out, path)
    first = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    pl.registry_load(spark, lines, out, path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == first
    assert skipped.agg(F.sum("skipped")).first()[0] > 0


def test_fuel_load_rejects_a_document_that_is_not_an_object(spark):
    docs = spark.createDataFrame([(datetime.date(2023, 9, 1), '["not", "an", "object"]')], "load_day date, doc string")
    out = new_run_dir(spark, "fuel-test")
    with pytest.raises(pl.NotAJsonObject):
        pl.fuel_rates_load(spark, docs, out, layer_path(out, "served", "fuel"))


def _landed(spark, *files):
    """Landed snapshot files with made-up aircraft: (path, text) each."""
    rows = [(path, bytearray(body.encode()), datetime.datetime(2024, 3, 2, 8)) for path, body in files]
    return spark.createDataFrame(rows, "path string, content binary, landed_at timestamp")


def _snapshot(now, *addresses):
    return json.dumps({"now": now, "aircraft": [{"hex": a, "lat": 1.5, "lon": 2.5} for a in addresses]})


def test_history_loads_of_one_day_add_up_and_reruns_change_nothing(spark):
    out = new_run_dir(spark, "history-test")
    served, silver = layer_path(out, "served", "positions"), layer_path(out, "silver", "positions")
    one = ("bronze/2024/03/01/a.json.gz", _snapshot(1709280000.0, "aaa001", "aaa002"))
    two = ("bronze/2024/03/01/b.json.gz", _snapshot(1709280005.0, "aaa001"))
    undated = ("bronze/2024/03/01/c.json.gz", '[{"hex": "aaa003"}]')
    empty = ("bronze/2024/03/01/d.json.gz", "{} trailing text")
    for files, reports in (([one, undated], 2), ([two], 3), ([two], 3), ([one, undated], 3), ([one, two], 3), ([empty], 3)):
        pl.history_ingest(spark, _landed(spark, *files), out, served)
        assert spark.read.parquet(silver).count() == reports
        assert spark.read.parquet(served).count() == reports
        assert spark.read.parquet(layer_path(out, "quarantine", "positions")).count() == 1


def test_prepared_day_without_reports_is_cleared(spark):
    out = new_run_dir(spark, "prepare-test")
    first, second = "raw/2024/03/01/a.json.gz", "raw/2024/03/02/a.json.gz"
    full = _landed(spark, (first, _snapshot(1709280000.0, "aaa001")), (second, _snapshot(1709366400.0, "aaa002")))
    assert pl.prepare_day_tables(spark, full, out).count() == 2
    left = pl.prepare_day_tables(spark, _landed(spark, (first, _snapshot(1709280000.0))), out).collect()
    assert [r["icao"] for r in left] == ["aaa002"]
