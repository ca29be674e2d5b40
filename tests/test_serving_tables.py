"""Area search, publication, reconciliation and fleet turnover against plain-Python versions."""

from __future__ import annotations

import datetime
import json
import random

from aerolake.operators import area, privacy
from aerolake.operators import turnover as to
from aerolake.plans import jobs
from aerolake.plans import pipelines as pl
from aerolake.runtime import new_run_dir
from aerolake.sinks.tables import layer_path, write_layer
from bruteforce import decode, elements, folder_day, listed, table

UTC = datetime.timezone.utc


def in_area(rows, request):
    start, end = (t.replace(tzinfo=UTC).timestamp() for t in (request.start, request.end))
    for r in rows:
        lat, lon = r["lat"], r["lon"]
        if lat is None or lon is None or not (request.south <= lat <= request.north and start <= r["timestamp"] < end):
            continue
        if lon >= request.west and lon <= request.east or request.west > request.east and (lon >= request.west or lon <= request.east):
            yield (request.name, r["id"], r["icao"], r["timestamp"], lat, lon)


def test_area_requests_match_a_full_search(spark, tables):
    want = [found for request in jobs.AREA_REQUESTS for found in in_area(table(tables, "served_positions"), request)]
    assert want and sorted(map(tuple, jobs.positions_in_area(spark, tables).collect())) == sorted(want)


def files_read(df):
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().apply("numFiles").value()


def test_any_area_and_few_files(spark):
    dice = random.Random(6)
    day = datetime.datetime(2024, 3, 1, tzinfo=UTC).timestamp()
    edges = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (10.0, -180.0), (None, 5.0), (5.0, None), (None, None), (float("nan"), 5.0)]
    places = [(dice.uniform(-90, 90), dice.uniform(-180, 180)) for _ in range(1500)] + edges
    rows = [(f"p{i}", f"a{i % 9}", day + dice.randrange(3 * 86400), lat, lon) for i, (lat, lon) in enumerate(places)]
    frame = spark.createDataFrame(rows, "id string, icao string, timestamp double, lat double, lon double")
    path = f"{new_run_dir(spark, 'area-test')}/positions"
    area.write_by_place(frame, path)
    assert spark.read.parquet(path).count() == len(rows)
    plain = [dict(zip(frame.columns, r)) for r in rows]
    noon = datetime.datetime(2024, 3, 1, 12)
    for south, north, west, east in [(-90, 90, -180, 180), (-90, 90, 170, -170), (50, 90, -180, 180), (-5, 5, -10, 10), (33.3, 33.4, 20, 60)]:
        request = area.AreaRequest("x", south, north, west, east, noon, noon + datetime.timedelta(days=2))
        assert sorted(map(tuple, area.positions_in_area(spark, path, request).collect())) == sorted(in_area(plain, request))
    small = area.positions_in_area(spark, path, area.AreaRequest("x", 1, 9, 1, 9, noon, noon + datetime.timedelta(hours=1)))
    small.collect()
    whole = spark.read.parquet(path)
    whole.collect()
    assert files_read(small) <= 1 < 300 < files_read(whole)


def test_private_aircraft_match_python(spark, tables):
    def spelling(address):
        return address.strip(" ~").lower()

    last = {}
    for r in table(tables, "registry_lines"):
        try:
            record = json.loads(r["line"].strip())
        except ValueError:
            continue
        icao = record.get("icao") if isinstance(record, dict) else None
        if isinstance(icao, str) and icao.strip("~"):
            key = (r["load_day"], r["line_no"])
            last[icao.strip("~")] = max(last.get(icao.strip("~"), (key, False)), (key, record.get("faa_ladd") is True or record.get("faa_pia") is True))
    private = {spelling(icao) for icao, (_, flagged) in last.items() if flagged}
    private |= {spelling(r["hex"]) for r in table(tables, "observations") if r["hex"] is not None and (r["dbFlags"] or 0) & 12}
    served = table(tables, "served_positions")
    want = sorted(r["id"] for r in served if spelling(r["icao"]) not in private)
    assert 0 < len(want) < len(served)
    assert sorted(r["id"] for r in jobs.publishable_positions(spark, tables).collect()) == want


def test_aircraft_that_become_private_are_withdrawn(spark):
    # Made-up aircraft. Only a JSON true in the latest record of an icao counts.
    lines = [
        (1, '{"icao": "A00001", "faa_ladd": true}'), (2, '{"icao": "A00001", "faa_ladd": "true"}'), (3, '{"icao": "a00002", "faa_pia": "true", "faa_ladd": 1}'),
        (4, '{"icao": "~a00003", "faa_pia": true}'), (5, "[]"), (6, '{"icao": "~", "faa_pia": true}'),
    ]
    registry = spark.createDataFrame([(datetime.date(2024, 1, 1), n, line) for n, line in lines], "load_day date, line_no long, line string")
    feed = "hex string, dbFlags long"
    positions = [(f"{a}_{t}", a, float(t), 1.0, 2.0, None, None) for t, a in ((100, "a00001"), (200, "A00002 "), (90000, "A00003"), (180000, "a00004"))]
    served = spark.createDataFrame(positions, "id string, icao string, timestamp double, lat double, lon double, altitude_baro double, ground_speed double")
    out = new_run_dir(spark, "public-test")
    for reports, public in (([("a00001", 3), (None, 8)], ["a00001", "A00002 ", "a00004"]), ([("~A00004", 8), ("a00004", 4)], ["a00001", "A00002 "])):
        withheld = privacy.withheld_aircraft(registry, spark.createDataFrame(reports, feed))
        pl.publish_public_positions(spark, served, withheld, out)
        assert [r["icao"] for r in spark.read.parquet(layer_path(out, "public", "positions")).orderBy("timestamp").collect()] == public
    listed_aircraft = {r["address"]: r["reasons"] for r in spark.read.parquet(layer_path(out, "served", "withheld_aircraft")).collect()}
    assert listed_aircraft == {"a00003": ["registry: privacy address"], "a00004": ["feed: limited display", "feed: privacy address"]}


def test_reconciliation_matches_python(spark, tables):
    def name(path):
        return "/".join(path.split("/")[-4:])

    landed = {}
    for f in table(tables, "snapshot_files"):
        status, doc = decode(f["content"])
        landed[name(f["path"])] = (status == "bad", len(elements(status, doc, bare_arrays=True)) > 0)
    known = {name(r["url"]) for r in listed(tables)}
    silver = {name(r["source_file"]) for r in table(tables, "observations")}
    winners = {}
    for r in jobs.silver_observations(spark, tables).collect():
        if r["id"] is not None:
            winners[r["id"]] = max(winners.get(r["id"], ((),)), ((r["source_file"], r["pos"]), (r["lat"], r["lon"])), key=lambda w: w[0])
    served = {r["id"]: (r["lat"], r["lon"]) for r in table(tables, "served_positions")}
    want = {}
    for file in known | set(landed) | silver:
        bad, full = landed.get(file, (False, False))
        row = want.setdefault(folder_day(file), [0] * 9)
        facts = (file in known, file in landed, file in silver, file in known and file not in landed and file not in silver, bad, full and file not in silver)
        for i, fact in enumerate(facts):
            row[i] += fact
    for ident, ((file, _), place) in winners.items():
        row = want[folder_day(file)]
        row[6] += 1
        row[7] += ident not in served
        row[8] += ident in served and served[ident] != place
    assert {str(r[0]): list(r[1:]) for r in jobs.load_reconciliation(spark, tables).collect()} == want


def weekly(seen):
    """(week, seen, appeared, disappeared) from (day, address) pairs."""
    weeks = {}
    for day, address in seen:
        weeks.setdefault(day - datetime.timedelta(days=day.weekday()), set()).add(address)
    before = {w: weeks.get(w - datetime.timedelta(days=7), set()) for w in weeks}
    return sorted((w, len(now), len(now - before[w]), len(before[w] - now)) for w, now in weeks.items())


def test_turnover_is_exact_for_small_fleets(spark, tables):
    seen = []
    for r in table(tables, "observations"):
        instant = r["timestamp"] if r["timestamp"] is not None else r["now"] or None
        if r["hex"] is not None and instant is not None:
            seen.append((datetime.datetime.fromtimestamp(instant, UTC).date(), r["hex"]))
    assert sorted(map(tuple, jobs.fleet_turnover(spark, tables).collect())) == weekly(seen)


def test_turnover_of_a_large_fleet_and_a_reloaded_day(spark):
    start = datetime.date(2024, 3, 4)
    path = f"{new_run_dir(spark, 'turnover-test')}/daily"
    fleets = {0: range(0, 60_000), 1: range(30_000, 70_000), 7: range(50_000, 130_000), 28: range(5)}
    for day, fleet in [(0, range(1_000_000, 1_000_100)), *fleets.items()]:  # the first day is loaded again
        seconds = (start - datetime.date(1970, 1, 1)).days * 86400 + day * 86400 + 60.0
        reports = spark.range(fleet.start, fleet.stop).selectExpr("hex(id) AS hex", "CAST(NULL AS double) AS timestamp", f"{seconds}D AS now")
        write_layer(to.daily_fleet(reports), path)
    found = sorted(map(tuple, to.fleet_turnover(spark.read.parquet(path)).collect()))
    exact = weekly((start + datetime.timedelta(days=d), i) for d, fleet in fleets.items() for i in fleet)
    assert [f[0] for f in found] == [e[0] for e in exact]
    for f, e, both in zip(found, exact, (70_000, 130_000, 5)):
        assert all(abs(a - b) <= 0.05 * both for a, b in zip(f[1:], e[1:]))
    assert found[2][1:] == (5, 5, 0)
