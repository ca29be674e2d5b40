"""Column expressions shared by the operators; all run inside Spark's generated code."""

from aerolake.functions.keys import position_id, shortest_decimal_text
from aerolake.functions.numbers import (
    DECIMAL_TEXT,
    co2_tons,
    co2_when_known,
    decimal_text_to_double,
    hours_from_positions,
    nan_to_null,
    round2,
)
from aerolake.functions.paths import base_name, dated_name, day_folder, folder_day, slot_file_name, slot_seconds
from aerolake.functions.times import (
    day_start_epoch,
    iso_week_start,
    month_start,
    parse_day_text,
    report_instant,
    utc_day,
    utc_hour_start,
)
from aerolake.functions.urls import resolve_href

__all__ = [
    "DECIMAL_TEXT",
    "base_name",
    "co2_tons",
    "co2_when_known",
    "dated_name",
    "day_folder",
    "day_start_epoch",
    "decimal_text_to_double",
    "folder_day",
    "hours_from_positions",
    "iso_week_start",
    "month_start",
    "nan_to_null",
    "parse_day_text",
    "position_id",
    "report_instant",
    "resolve_href",
    "round2",
    "shortest_decimal_text",
    "slot_file_name",
    "slot_seconds",
    "utc_day",
    "utc_hour_start",
]
