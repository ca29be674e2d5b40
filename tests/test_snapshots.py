"""Decoding landed snapshot files: made-up files of every odd shape, and the given
tables against a plain-Python decoder."""

from __future__ import annotations

import gzip
import json

import pytest

from aerolake.operators import snapshots as sn
from aerolake.plans import jobs
from bruteforce import decode, elements, folder_day, number, table, text

# Made-up snapshot files, one per odd case the decoder must survive.
DOC = {"now": 1698796805.0, "messages": 7, "aircraft": [
    {"hex": "4d2228", "flight": "LAKE7   ", "t": "A21N", "alt_baro": 2875, "gs": 187.4, "squawk": "2041",
     "emergency": "minfuel", "lat": 35.8571, "lon": 14.4775, "seen": 0.3},
    {"hex": "~def456", "alt_baro": "ground", "gs": "12", "emergency": ""},
    5,
]}
FILES = {
    "bronze/readsb-hist/2023/11/01/000000Z.json.gz": gzip.compress(json.dumps(DOC).encode()),
    "bronze/readsb-hist/2023/11/01/000005Z.json.gz": json.dumps(DOC, indent=2).encode(),
    "bronze/readsb-hist/2023/11/01/000010Z.json.gz": json.dumps([{"hex": "aaa111", "seen": 1.5}]).encode(),
    "bronze/readsb-hist/2023/11/01/000015Z.json.gz": json.dumps(DOC).encode()[:40],
    "bronze/readsb-hist/2023/11/01/000020Z.json.gz": gzip.compress(b'{"now": 0, "aircraft": []}'),
    "bronze/readsb-hist/2023/11/01/000025Z.json.gz": b'{"aircraft": [{"hex": "bbb222", "timestamp": 1698796801.5}, {"hex": "ccc333", "seen": 2.0}]}',
    "bronze/readsb-hist/2023/11/01/000030Z.json.gz": gzip.compress(b"not json")[:10],
    "bronze/readsb-hist/2023/11/01/000035Z.json.gz": b"   ",
}


@pytest.fixture(scope="module")
def made_up(spark):
    import datetime

    landed = datetime.datetime(2023, 11, 1, 0, 1, tzinfo=datetime.timezone.utc)
    rows = [(p, landed, len(c), bytearray(c)) for p, c in FILES.items()]
    return spark.createDataFrame(rows, "path string, landed_at timestamp, size bigint, content binary")


def test_read_snapshots_statuses(made_up):
    got = {r["path"].rsplit("/", 1)[-1]: (r["status"], r["now"], r["aircraft"]) for r in sn.read_snapshots(made_up).collect()}
    assert got["000000Z.json.gz"] == ("object", 1698796805.0, 3)
    assert got["000005Z.json.gz"] == ("object", 1698796805.0, 3)
    assert got["000010Z.json.gz"] == ("array", None, 1)
    assert got["000015Z.json.gz"] == ("bad", None, None)
    assert got["000020Z.json.gz"] == ("object", 0.0, 0)
    assert got["000025Z.json.gz"] == ("object", None, 2)
    assert got["000030Z.json.gz"] == ("bad", None, None)
    assert got["000035Z.json.gz"] == ("bad", None, None)


def test_gzip_and_plain_agree(made_up):
    rows = sn.explode_snapshots(made_up).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["path"].rsplit("/", 1)[-1], []).append(tuple(list(r)[1:]))
    assert sorted(by_file["000000Z.json.gz"]) == sorted(by_file["000005Z.json.gz"])
    first = sorted(by_file["000000Z.json.gz"])
    assert first[0][2:] == ("4d2228", None, "A21N", "2875", 187.4, "minfuel", 35.8571, 14.4775)
    assert first[1][2:] == ("~def456", None, None, "ground", None, "", None, None)
    assert first[2][2:] == (None,) * 8  # an element that is not an object
    assert "000010Z.json.gz" not in by_file  # bare arrays give no rows here
    assert by_file["000025Z.json.gz"][0][1] == 0.0  # missing now reads 0


def test_normalize_takes_bare_arrays_and_resolves_timestamps(made_up):
    got = {(r["path"].rsplit("/", 1)[-1], r["pos"]): (r["icao"], r["timestamp"], r["id"])
           for r in sn.normalize_snapshots(made_up, keep=("path",)).collect()}
    assert got[("000010Z.json.gz", 0)] == ("aaa111", 1.5, "aaa111_1.5")  # seen: no timestamps in file
    assert got[("000025Z.json.gz", 0)] == ("bbb222", 1698796801.5, "bbb222_1698796801.5")
    assert got[("000025Z.json.gz", 1)] == ("ccc333", None, None)  # the file has timestamps
    assert got[("000000Z.json.gz", 0)][2] == "4d2228_1698796805.0"


def python_explode(root, bare_arrays=False):
    out = []
    for f in table(root, "snapshot_files"):
        status, doc = decode(f["content"])
        for pos, el in enumerate(elements(status, doc, bare_arrays)):
            out.append((f, status, doc, pos, el if isinstance(el, dict) else {}))
    return out


def test_explode_snapshots_matches_python(spark, tables):
    ours = sorted(tuple(r) for r in jobs.explode_snapshots(spark, tables).collect())
    theirs = []
    for f, status, doc, pos, el in python_explode(tables):
        now = number(doc.get("now"))
        theirs.append((f["path"], pos, now if now is not None else 0.0, text(el.get("hex")), text(el.get("r")),
                       text(el.get("t")), text(el.get("alt_baro")), number(el.get("gs")), text(el.get("emergency")),
                       number(el.get("lat")), number(el.get("lon"))))
    assert ours == sorted(theirs)


def test_normalize_observations_matches_python(spark, tables):
    ours = sorted(tuple(r) for r in jobs.normalize_observations(spark, tables).collect())
    theirs = []
    by_file = {}
    for item in python_explode(tables, bare_arrays=True):
        by_file.setdefault(item[0]["path"], []).append(item)
    for path, items in by_file.items():
        has_ts = any(number(el.get("timestamp")) is not None for *_, el in items)
        for f, status, doc, pos, el in items:
            now = number(doc.get("now")) if status == "object" else None
            ts = number(el.get("timestamp"))
            if ts is None and now not in (None, 0.0):
                ts = now
            if ts is None and not has_ts:
                ts = number(el.get("seen"))
            icao = text(el.get("hex"))
            ident = f"{icao}_{ts!r}" if icao is not None and ts is not None else None
            theirs.append((path, pos, icao, ts, ident, number(el.get("lat")), number(el.get("lon")), text(el.get("alt_baro"))))
    assert ours == sorted(theirs)


def test_field_coverage_matches_python(spark, tables):
    ours = sorted((str(r["day"]), r["field"], r["present"], r["elements"]) for r in jobs.snapshot_field_coverage(spark, tables).collect())
    counts, totals = {}, {}
    for f, status, doc, pos, el in python_explode(tables):
        raw = elements(status, doc)[pos]
        if not isinstance(raw, dict):
            continue
        day = folder_day(f["path"])
        totals[day] = totals.get(day, 0) + 1
        for k in set(raw):
            counts[(day, k)] = counts.get((day, k), 0) + 1
    assert ours == sorted((d, k, n, totals[d]) for (d, k), n in counts.items())


def test_snapshot_positions_ranks(spark, tables):
    rows = jobs.snapshot_positions(spark, tables).collect()
    by_icao = {}
    for r in rows:
        by_icao.setdefault(r["icao"], []).append(r)
    for icao, items in by_icao.items():
        ordered = sorted(items, key=lambda r: (r["timestamp"] is None, r["timestamp"] or 0, r["path"], r["pos"]))
        assert [r["rank"] for r in ordered] == list(range(1, len(items) + 1))


def test_union_keeps_every_row(spark, tables):
    union = jobs.union_observation_batches(spark, tables)
    n_obs = len(table(tables, "observations"))
    n_new = len(python_explode(tables))
    assert union.count() == n_obs + n_new
    assert union.filter("source_file like 'bronze/%'").count() == 0
