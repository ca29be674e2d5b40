"""Dates and names taken from landed-file paths such as ``bronze/readsb-hist/2023/11/01/000000Z.json.gz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_FOLDER = r"([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$"
_SLOT_NAME = r"^([0-9]{2})([0-9]{2})([0-9]{2})Z"


def folder_day(path: Column) -> Column:
    """The date of the ``YYYY/MM/DD`` folder that holds a file."""
    text = F.concat_ws(
        "-",
        F.regexp_extract(path, _DATE_FOLDER, 1),
        F.regexp_extract(path, _DATE_FOLDER, 2),
        F.regexp_extract(path, _DATE_FOLDER, 3),
    )
    return F.try_to_date(F.nullif(text, F.lit("--")), "yyyy-MM-dd")


def base_name(path: Column) -> Column:
    """Last path segment."""
    return F.substring_index(path, "/", -1)


def dated_name(path: Column) -> Column:
    """``YYYY/MM/DD/name``: the part of a path that identifies a snapshot file."""
    return F.regexp_extract(path, r"([0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]*)$", 1)


def slot_seconds(name: Column) -> Column:
    """Seconds after midnight encoded in a ``HHMMSSZ`` file name, NULL if not one."""
    h = F.regexp_extract(name, _SLOT_NAME, 1)
    m = F.regexp_extract(name, _SLOT_NAME, 2)
    s = F.regexp_extract(name, _SLOT_NAME, 3)
    return F.when(
        name.rlike(_SLOT_NAME), h.cast("long") * 3600 + m.cast("long") * 60 + s.cast("long")
    )


def slot_file_name(slot: Column, period_seconds: int = 5, suffix: str = "Z.json.gz") -> Column:
    """File name of snapshot slot ``slot``: ``HHMMSS`` of ``slot * period`` after midnight."""
    secs = slot * F.lit(period_seconds)
    return F.format_string(
        "%02d%02d%02d" + suffix.replace("%", "%%"),
        (F.floor(secs / 3600)).cast("int"),
        (F.floor((secs % 3600) / 60)).cast("int"),
        (secs % 60).cast("int"),
    )


def day_folder(day: Column) -> Column:
    """``YYYY/MM/DD`` for a date."""
    return F.date_format(day, "yyyy/MM/dd")
