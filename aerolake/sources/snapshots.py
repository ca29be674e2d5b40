"""Decoding landed snapshot files.

A snapshot file is one JSON document ``{now, messages, aircraft: [...]}``. Files are
named ``.json.gz`` whether or not they are compressed, so Spark's extension-based
codec choice cannot be used: the bytes are inflated on the executors when they start
with the gzip magic number, and parsed there with the types and the text that the feed
gave them. Only the wanted fields become columns.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from aerolake.functions.typed_json import (
    Number, as_double, as_long, as_string, as_string_or_number, as_strings, as_text, parse, storable, written,
)
from aerolake.runtime import send_with_tasks

send_with_tasks(__name__)

GZIP_MAGIC = b"\x1f\x8b"

_POSITION = {"lat": "double", "lon": "double", "nic": "bigint", "rc": "bigint", "seen_pos": "double"}

# The feed's fields that silver has a column for, with the kind of value each takes.
FEED_FIELDS = {
    "type": "string", "flight": "string", "r": "string", "t": "string", "dbFlags": "bigint", "alt_baro": "string or number",
    "alt_geom": "double", "gs": "double", "track": "double", "baro_rate": "bigint", "squawk": "string", "emergency": "string",
    "category": "string", "nav_qnh": "double", "nav_altitude_mcp": "double", "nav_modes": "strings", "lat": "double", "lon": "double",
    "nic": "bigint", "rc": "bigint", "seen_pos": "double", "version": "bigint", "nac_p": "bigint", "sil": "bigint",
    "sil_type": "string", "mlat": "strings", "tisb": "strings", "rssi": "double", "seen": "double", "lastPosition": "position",
}


def _position(value) -> dict | None:
    if not isinstance(value, dict):
        return None
    return {name: _KINDS[kind][1](value.get(name)) for name, kind in _POSITION.items()}


_KINDS: dict[str, tuple[str, Callable]] = {
    "text": ("string", as_text),
    "string": ("string", as_string),
    "string or number": ("string", as_string_or_number),
    "double": ("double", as_double),
    "bigint": ("bigint", as_long),
    "strings": ("array<string>", as_strings),
    "position": (f"struct<{','.join(f'{name}:{kind}' for name, kind in _POSITION.items())}>", _position),
}


def load_document(content: bytes | None) -> tuple[str, object]:
    """('object', dict), ('array', list) or ('bad', None) for the bytes of one file."""
    try:
        raw = gzip.decompress(content) if content[:2] == GZIP_MAGIC else content
        document = parse(raw.decode("utf-8"))
    except (OSError, EOFError, TypeError, ValueError, zlib.error):
        return "bad", None
    if isinstance(document, dict):
        return "object", document
    return ("array", document) if isinstance(document, list) else ("bad", None)


def _aircraft(status: str, document, bare_arrays: bool = False) -> list:
    listed = document.get("aircraft") if status == "object" else document if bare_arrays else None
    return listed if isinstance(listed, list) else []


def read_headers(files: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Per file: ``keep``, ``status`` ('object', 'array' or 'bad'), ``now``, ``messages`` and the number of ``aircraft``."""
    header = T.StructType.fromDDL("status string, now double, messages bigint, aircraft bigint")
    schema = T.StructType([*(files.schema[c] for c in keep), *header])
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for content in batch.column("content"):
                status, document = load_document(content.as_py())
                header = document if status == "object" else {}
                size = None if status == "bad" else len(_aircraft(status, document, bare_arrays=True))
                rows.append((status, as_double(header.get("now")), as_long(header.get("messages")), size))
            columns = zip(*rows) if rows else [[]] * 4
            found = [pa.array(c, arrow.field(len(keep) + i).type) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).cast(arrow.field(c).type) for c in keep), *found], schema=arrow)

    return files.select(*keep, "content").mapInArrow(read, schema)


def read_reports(
    files: DataFrame,
    keep: tuple[str, ...] = ("path", "landed_at"),
    fields: dict[str, str] = FEED_FIELDS,
    bare_arrays: bool = False,
    others: bool = False,
    unreadable: bool = False,
) -> DataFrame:
    """One row per aircraft element: ``keep``, ``pos`` from 0, the file's ``now`` and the wanted ``fields``.

    ``fields`` gives each column's kind: a value of another kind is NULL, except that 'text'
    takes any value as written. An element that is no object has NULL in every field. ``timed_file``
    tells whether any element of the file has a ``timestamp`` of its own. With
    ``bare_arrays`` a top-level array is the aircraft list of a file without ``now``; other such
    files give no rows, nor do files that do not parse. With ``others``, members without a column of their
    own are kept too: ``other_fields`` lists their names in byte order, and ``other`` is a JSON object of
    them (NULL for an element that is no object). With ``unreadable``, a file that does not parse gives one row
    without a ``pos``.
    """
    columns = {"pos": "bigint", "now": "double", "timed_file": "boolean"} | {name: _KINDS[kind][0] for name, kind in fields.items()}
    if others:
        columns |= {"other_fields": "array<string>", "other": "string"}
    ddl = ", ".join(f"`{name}` {kind}" for name, kind in columns.items())
    schema = T.StructType([*(files.schema[c] for c in keep), *T.StructType.fromDDL(ddl)])
    arrow = to_arrow_schema(schema)
    readers = [(name, _KINDS[kind][1]) for name, kind in fields.items()]

    def portion(batch: pa.RecordBatch, row: int, first: int | None, elements: list, now: float | None, timed: bool) -> pa.RecordBatch:
        known = [e if isinstance(e, dict) else {} for e in elements]
        columns = [batch.column(c).take(pa.array([row] * len(known), pa.int64())).cast(arrow.field(c).type) for c in keep]
        columns += [pa.array([None] if first is None else range(first, first + len(known)), pa.int64())]
        columns += [pa.array([value] * len(known), kind) for value, kind in ((now, pa.float64()), (timed, pa.bool_()))]
        columns += [pa.array([read(e.get(name)) for e in known], arrow.field(name).type) for name, read in readers]
        if others:
            rest = [{k: v for k, v in e.items() if k not in fields} for e in known]
            names = [sorted(map(storable, members), key=str.encode) for members in rest]
            texts = [storable(written(members)) if isinstance(e, dict) else None for e, members in zip(elements, rest)]
            columns += [pa.array(names, arrow.field("other_fields").type), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, schema=arrow)

    def read(batches: Iterator[pa.RecordBatch], size: int = 10_000) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, content in enumerate(batch.column("content")):
                status, document = load_document(content.as_py())
                elements = _aircraft(status, document, bare_arrays)
                now = as_double(document.get("now")) if status == "object" else None
                timed = any(isinstance(e, dict) and isinstance(e.get("timestamp"), Number) for e in elements)
                if unreadable and status == "bad":
                    yield portion(batch, row, None, [None], None, False)
                for first in range(0, len(elements), size):
                    yield portion(batch, row, first, elements[first : first + size], now, timed)

    return files.select(*keep, "content").mapInArrow(read, schema)
