"""Fetching, silver with every field, and restated emissions against plain-Python versions."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from aerolake.operators import snapshots as sn
from aerolake.plans import history_load as hl
from aerolake.plans import jobs
from aerolake.plans import pipelines as pl
from aerolake.runtime import new_run_dir
from aerolake.sinks.tables import layer_path, write_layer
from aerolake.sources.landing import LandingFailed, land_from_table
from aerolake.sources.snapshots import FEED_FIELDS
from bruteforce import Written, decode, elements, listed, number, table, text


def resolved(status, doc, items):
    """The timestamp of each element of one file."""
    items = [e if isinstance(e, dict) else {} for e in items]
    timed = any(number(e.get("timestamp")) is not None for e in items)
    now = number(doc.get("now")) if status == "object" else None
    for e in items:
        own = number(e.get("timestamp"))
        yield own if own is not None else now if now else None if timed else number(e.get("seen"))


def expected_value(kind, v):
    if kind == "double":
        return number(v)
    if kind == "bigint":
        whole = isinstance(v, Written) and v.text.lstrip("-").isdigit() and abs(int(v.text)) < 2**63
        return int(v.text) if whole else None
    if kind == "string or number":
        return text(v) if isinstance(v, (str, Written)) else None
    if kind == "strings":
        return v if isinstance(v, list) and all(isinstance(x, str) for x in v) else None
    if kind == "position":
        whole = ("nic", "rc")
        names = ("lat", "lon", "nic", "rc", "seen_pos")
        return tuple(expected_value("bigint" if n in whole else "double", v.get(n)) for n in names) if isinstance(v, dict) else None
    return v if isinstance(v, str) else None


def expected_silver(files):
    for url, content in files:
        status, doc = decode(content)
        items = elements(status, doc, bare_arrays=True)
        for pos, (e, timestamp) in enumerate(zip(items, resolved(status, doc, items))):
            e = e if isinstance(e, dict) else {}
            icao = text(e.get("hex"))
            ident = None if icao is None or timestamp is None else f"{icao}_{timestamp!r}"
            values = [expected_value(kind, e.get(name)) for name, kind in FEED_FIELDS.items()]
            others = sorted((k for k in e if k not in {"hex", "timestamp", *FEED_FIELDS}), key=str.encode)
            yield (url, pos, icao, timestamp, ident, *values, others)


def plain(rows):
    return sorted((tuple(tuple(v) if hasattr(v, "asDict") else v for v in r) for r in rows), key=lambda r: (r[0], r[1]))


def test_silver_keeps_every_field(spark, tables):
    files = [(f["url"], f["content"]) for f in table(tables, "archive_files") if f["status"] == 200 and f["content"] is not None]
    assert plain(jobs.silver_all_fields(spark, tables).collect()) == plain(expected_silver(files))


#: A made-up file whose members have other kinds than the feed documents.
ODD = """{"now": 1709280000, "aircraft": [
 {"hex": "aaa001", "alt_baro": 30000.10, "gs": "n/a", "nic": 8.0, "rc": 186, "flight": "LAKE7   ", "Flight": "x", "squawk": 7700,
  "nav_modes": [], "mlat": ["lat", 5], "lastPosition": {"lat": 1, "nic": "8", "more": 1}, "wind": {"dir": 12.50}, "\\u00e9": null, "type": null},
 "{\\"hex\\": \\"aaa002\\"}", null, {"hex": 12, "alt_baro": {"feet": 1}, "lat": 1e2, "lon": 12345678901234567890123, "version": 12345678901234567890123}]}"""


def test_members_of_unexpected_kinds(spark):
    landed = datetime.datetime(2024, 3, 1)
    files = spark.createDataFrame([("u", landed, bytearray(ODD.encode())), ("v", landed, bytearray(b"[1"))], "path string, landed_at timestamp, content binary")
    reports = sn.feed_reports(files)
    rows = reports.filter("pos IS NOT NULL").select("path", "pos", "icao", "timestamp", "id", *FEED_FIELDS, "other_fields")
    assert plain(rows.collect()) == plain(expected_silver([("u", ODD.encode())]))
    assert reports.filter("pos = 0").first()["other"] == '{"Flight":"x","wind":{"dir":12.50},"é":null}'
    assert [r["path"] for r in reports.filter("pos IS NULL").collect()] == ["v"]
    exploded = sn.explode_snapshots(files).orderBy("pos").collect()
    assert [r["hex"] for r in exploded] == ["aaa001", None, None, "12"]
    assert [r["alt_baro"] for r in exploded] == ["30000.10", None, None, '{"feet":1}']


def test_scheduled_load_matches_python(spark, tables):
    landed = {"/".join(f["path"].split("/")[-4:]) for f in table(tables, "snapshot_files")}
    wanted = {r["url"] for r in listed(tables) if "/".join(r["url"].split("/")[-4:]) not in landed}
    served = {r["id"]: dict(r) for r in table(tables, "served_positions")}
    files = sorted((f["url"], f["content"]) for f in table(tables, "archive_files") if f["url"] in wanted and f["status"] == 200 and f["content"] is not None)
    assert files
    lat, lon = 5 + list(FEED_FIELDS).index("lat"), 5 + list(FEED_FIELDS).index("lon")
    for r in expected_silver(files):
        if r[4] is not None:
            served[r[4]] = {"altitude_baro": None, "ground_speed": None} | served.get(r[4], {}) | {
                "id": r[4], "icao": r[2], "timestamp": r[3], "lat": r[lat], "lon": r[lon]
            }
    got = sorted(tuple(r) for r in jobs.scheduled_history_load(spark, tables).collect())
    assert got == sorted(tuple(r[c] for c in pl.POSITION_COLUMNS) for r in served.values())


def snapshot(now, *addresses):
    return bytearray(json.dumps({"now": now, "aircraft": [{"hex": a, "lat": now % 90, "lon": 2.5} for a in addresses]}).encode())


@pytest.fixture()
def archive(spark):
    """A made-up archive: five listed files, one of which fails, one of which was landed earlier."""
    base = "https://example.org/data/2024/03/01/"
    names = [f"00000{i}Z.json.gz" for i in range(5)]
    html = "".join(f'<a href="{n}">{n}</a>' for n in names)
    pages = spark.createDataFrame([(base + "index.html?shard=0&page=0", html)], "url string, html string")
    earlier = spark.createDataFrame([("bronze/readsb-hist/2024/03/01/000004Z.json.gz",)], "path string")
    bodies = [snapshot(1709280000.5 + i // 2, "aaa001", f"bbb00{i}") for i in range(5)]
    answers = [(base + n, 503 if i == 1 else 200, None if i == 1 else b) for i, (n, b) in enumerate(zip(names, bodies))]
    return pages, earlier, spark.createDataFrame(answers, "url string, status long, content binary"), base


def positions(spark, path):
    return sorted(tuple(r) for r in pl.read_positions(spark, path).collect())


def test_runs_of_any_size_load_the_same_and_failures_stay_pending(spark, archive):
    pages, earlier, answers, base = archive
    found = []
    for per_day in (None, 1):
        out = new_run_dir(spark, "scheduled-test")
        served, silver = layer_path(out, "served", "positions"), layer_path(out, "silver", "positions")
        for _ in range(2):  # the second call finds nothing new
            hl.load_backlog(spark, pages, earlier, lambda m: land_from_table(m, answers), out, served, per_day=per_day)
            hl.history_load(spark, pages, earlier, lambda m: land_from_table(m, answers), out, served)
            found.append((positions(spark, served), spark.read.parquet(silver).count()))
        failed = hl.failed_fetches(spark, out).collect()
        assert [(r["url"], r["error"]) for r in failed] == [(base + "000001Z.json.gz", "HTTP status 503")]
        assert failed[0]["tries"] == 3
    assert found == [found[0]] * 4 and len(found[0][0]) == 5 and found[0][1] == 6
    # Once the archive answers, the failed file is loaded too.
    mended = answers.withColumns({"status": F.lit(200), "content": F.coalesce("content", F.lit(snapshot(1709280009.5, "ccc001")))})
    hl.history_load(spark, pages, earlier, lambda m: land_from_table(m, mended), out, served)
    assert len(positions(spark, served)) == 6 and not hl.failed_fetches(spark, out).count()


def test_a_failure_can_stop_the_load_before_positions_change(spark, archive):
    pages, earlier, answers, _ = archive
    out = new_run_dir(spark, "scheduled-test")
    served = layer_path(out, "served", "positions")
    with pytest.raises(LandingFailed, match="503"):
        hl.history_load(spark, pages, earlier, lambda m: land_from_table(m, answers), out, served, stop_on_failure=True)
    assert hl.fetch_record(spark, out).filter("status = 'landed'").count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(served)
    hl.history_load(spark, pages, earlier, lambda m: land_from_table(m, answers), out, served)  # takes the landed files along
    assert len(positions(spark, served)) == 5


def test_restated_days_match_full_reports(spark, tables):
    rows = jobs.emissions_restatement(spark, tables).collect()
    before = {(r["icao"], r["day"]): r for r in jobs.hours_flown(spark, tables).collect()}
    co2 = {(r["icao"], r["day"]): r["co2"] for r in jobs.aircraft_day_co2(spark, tables).collect()}
    after: dict = {}
    served = {r["id"] for r in table(tables, "served_positions")}
    for r in jobs.history_ingest(spark, tables).collect():
        day = datetime.datetime.fromtimestamp(r["timestamp"], datetime.timezone.utc).date()
        after.setdefault((r["icao"], day), []).append(r["id"])
    changed = {k: len(ids) for k, ids in after.items() if len(ids) != (before[k]["positions"] if k in before else 0)}
    assert {(r["icao"], r["day"]): r["positions_after"] for r in rows} == changed
    assert sum(r["positions_after"] - r["positions_before"] for r in rows) == len({i for ids in after.values() for i in ids} - served)
    for r in rows:
        old = before.get((r["icao"], r["day"]))
        assert (r["positions_before"], r["hours_before"]) == ((old["positions"], old["hours_flown"]) if old else (0, 0.0))
        assert r["co2_before"] == co2.get((r["icao"], r["day"]))
        assert r["hours_after"] == round(r["positions_after"] * 5 / 3600, 2)


def test_restating_twice_gives_nothing_and_spares_other_gold_rows(spark):
    out = new_run_dir(spark, "restate-test")
    served, gold = layer_path(out, "served", "positions"), layer_path(out, "gold", "emissions")
    day = datetime.date(2024, 3, 1)
    old = spark.createDataFrame([("aaa001_1709280000.5", "aaa001", 1709280000.5, 1.0, 2.0, None, None)],
                                "id string, icao string, timestamp double, lat double, lon double, altitude_baro double, ground_speed double")
    pl.publish_positions(old, served)
    write_layer(spark.createDataFrame([("zzz999", day, 7, 0.01, 9.9)], "icao string, day date, positions long, hours_flown double, co2 double"), gold)
    types = spark.createDataFrame([("aaa001", "A320")], "icao string, type string")
    rates = spark.createDataFrame([("A320", 800.0)], "aircraft_type string, galph double")
    body = json.dumps([{"hex": "aaa001", "timestamp": 1709280000.5 + 5 * i} for i in range(8)])
    files = spark.createDataFrame([("2024/03/01/a", datetime.datetime(2024, 3, 1), bytearray(body.encode()))], "path string, landed_at timestamp, content binary")
    first = pl.restate_emissions(spark, files, out, served, types, rates, gold).collect()
    assert [tuple(r) for r in first] == [("aaa001", day, 1, 8, 0.0, 0.01, None, 0.08)]
    assert pl.restate_emissions(spark, files, out, served, types, rates, gold).count() == 0
    kept = sorted((r["icao"], r["positions"], r["co2"]) for r in spark.read.parquet(gold).collect())
    assert kept == [("aaa001", 8, 0.08), ("zzz999", 7, 9.9)]
