"""JSON values with their types and their text, for readers that run on the executors.

Spark's ``from_json`` reads a number, a string holding that number and a string holding an
object alike into a string column, and rewrites numbers. Here a number keeps the text it was
written with and can be told from a string.
"""

from __future__ import annotations

import json

from aerolake.runtime import send_with_tasks

send_with_tasks(__name__)


class Number(str):
    """A JSON number as written."""


class WholeNumber(Number):
    """A JSON number written as an integer."""


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse(text: str, **options):
    """The value of a text that is one JSON value; else a ``ValueError``."""
    try:
        return json.loads(text, parse_int=WholeNumber, parse_float=Number, parse_constant=_reject, **options)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def written(value) -> str:
    """A value as JSON text, its numbers as they were."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{written(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(written, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def storable(text: str) -> str:
    """Text that UTF-8 can hold: half a surrogate pair becomes '?'."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def as_text(value) -> str | None:
    """A string's contents, any other value as written."""
    return None if value is None else storable(value if isinstance(value, str) else written(value))


def as_string(value) -> str | None:
    return storable(value) if type(value) is str else None


def as_string_or_number(value) -> str | None:
    return storable(value) if isinstance(value, str) else None


def as_double(value) -> float | None:
    return float(value) if isinstance(value, Number) else None


def as_long(value) -> int | None:
    if type(value) is not WholeNumber or len(value) > 20:
        return None
    number = int(value)
    return number if -(2**63) <= number < 2**63 else None


def as_strings(value) -> list[str] | None:
    if not isinstance(value, list) or any(type(item) is not str for item in value):
        return None
    return [storable(item) for item in value]
