"""Listing links, pending files and backlog runs against a plain-Python reading."""

from __future__ import annotations

import re

from aerolake.plans import jobs
from aerolake.sources.listing import page_links
from bruteforce import folder_day, listed, table
from bruteforce import page_links as parsed_links


def test_listing_links_match_html_parser(spark, tables):
    ours = sorted(tuple(r) for r in jobs.listing_links(spark, tables).collect())
    theirs = sorted((d["page_url"], d["link_pos"], d["href"], d["url"], d["file_name"]) for d in listed(tables))
    assert ours == theirs


def test_odd_tags_match_html_parser(spark):
    # Made-up markup of every shape that a listing could have.
    html = """<a title="x>y" href="1.json.gz">1</a><a-b href="no.json.gz"><abbr href="no"><A HREF = '2.json.gz' >2</A>
    <a data-href="no" disabled href=3.json.gz>3</a><!-- <a href="no"> --><a title="href='no'" class=b href="a&#x2F;4&#46;json.gz?x=1&amp;y=&quot;&#x1F6EB;&amp;#47;">4</a>
    <a name="top">none</a><a
      href="./5.json.gz"
      rel='a b'>5</a><a>none</a><a href="">empty</a><a href='it&apos;s'>6</a>"""
    found = page_links(spark.createDataFrame([("https://example.org/", html)], "url string, html string")).orderBy("link_pos").collect()
    assert [r["href"] for r in found] == parsed_links(html)


def _pending(root):
    landed = set()
    for f in table(root, "snapshot_files"):
        m = re.search(r"([0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]*)$", f["path"])
        if m:
            landed.add(m.group(1))

    def order(d):
        shard = int(re.search(r"shard=([0-9]+)", d["page_url"]).group(1))
        page = int(re.search(r"page=([0-9]+)", d["page_url"]).group(1))
        return (shard, page, d["page_url"], d["link_pos"])

    first = {}
    for d in sorted(listed(root), key=order):
        day = folder_day(d["url"])
        first.setdefault((day, d["url"]), d)
    per_day = {}
    for (day, url), d in sorted(first.items(), key=lambda kv: order(kv[1])):
        if f"{day.replace('-', '/')}/{d['file_name']}" not in landed:
            per_day.setdefault(day, []).append(d)
    return per_day


def test_pending_files_and_runs(spark, tables):
    per_day = _pending(tables)
    want = sorted((day, i + 1, d["url"], d["file_name"]) for day, ds in per_day.items() for i, d in enumerate(ds) if i < 100)
    ours = sorted((str(r["day"]), r["rank"], r["url"], r["file_name"]) for r in jobs.pending_files(spark, tables).collect())
    assert ours == want
    runs = sorted((str(r["day"]), r["url"], r["run"]) for r in jobs.history_backlog_runs(spark, tables).collect())
    assert runs == sorted((day, d["url"], i // 100 + 1) for day, ds in per_day.items() for i, d in enumerate(ds))


def test_limit_first_takes_from_the_first_listed(spark, tables):
    from aerolake.operators.files import pending_files
    from aerolake.sources import tables as tb

    limit = 2
    landed = set()
    for f in table(tables, "snapshot_files"):
        m = re.search(r"([0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]*)$", f["path"])
        if m:
            landed.add(m.group(1))

    def order(d):
        return (int(re.search(r"shard=([0-9]+)", d["page_url"]).group(1)),
                int(re.search(r"page=([0-9]+)", d["page_url"]).group(1)), d["page_url"], d["link_pos"])

    first, per_day = {}, {}
    for d in sorted(listed(tables), key=order):
        first.setdefault((folder_day(d["url"]), d["url"]), d)
    for (day, url), d in sorted(first.items(), key=lambda kv: order(kv[1])):
        per_day.setdefault(day, []).append(d)
    want = set()
    for day, ds in per_day.items():
        kept = [d for d in ds[:limit] if f"{day.replace('-', '/')}/{d['file_name']}" not in landed]
        want |= {(day, i + 1, d["url"]) for i, d in enumerate(kept)}
    pages, files = tb.listing_pages(spark, tables), tb.snapshot_files(spark, tables)
    got = {(str(r["day"]), r["rank"], r["url"]) for r in pending_files(pages, files, limit=limit, limit_first=True).collect()}
    assert got == want
