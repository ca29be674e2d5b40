"""Plain-Python versions of the file decoding and listing rules, used as test oracles."""

from __future__ import annotations

import gzip
import json
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow.parquet as pq


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


class Written(float):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        self = super().__new__(cls, text)
        self.text = text
        return self


def decode(content: bytes):
    """(status, document): status 'object', 'array' or 'bad'."""
    raw = content
    if content[:2] == b"\x1f\x8b":
        try:
            raw = gzip.decompress(content)
        except Exception:
            return "bad", None
    try:
        doc = json.loads(raw.decode("utf-8"), parse_int=Written, parse_float=Written)
    except Exception:
        return "bad", None
    if isinstance(doc, dict):
        return "object", doc
    if isinstance(doc, list):
        return "array", doc
    return "bad", None


def number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return v.text if isinstance(v, Written) else json.dumps(v)


def elements(doc_status, doc, bare_arrays=False):
    if doc_status == "object":
        items = doc.get("aircraft")
        return items if isinstance(items, list) else []
    if doc_status == "array" and bare_arrays:
        return doc
    return []


def folder_day(path: str):
    m = re.search(r"([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$", path)
    return f"{m.group(1)}-{m.group(2)}-{m.group(3)}" if m else None


class _Links(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs.append(dict(attrs).get("href"))


def page_links(html: str) -> list:
    parser = _Links()
    parser.feed(html)
    return parser.hrefs


def listed(root: str) -> list[dict]:
    out = []
    for page in table(root, "listing_pages"):
        for pos, href in enumerate(page_links(page["html"])):
            if href is not None and href.endswith(".json.gz"):
                url = urljoin(page["url"], href)
                out.append({"page_url": page["url"], "link_pos": pos, "href": href, "url": url,
                            "file_name": url.rsplit("/", 1)[-1]})
    return out
