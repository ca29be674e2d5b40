"""Results computed straight from landed snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import folder_day, position_id, utc_day
from aerolake.operators.paging import rank_within
from aerolake.sources.snapshots import FEED_FIELDS, read_headers, read_reports


def read_snapshots(files: DataFrame) -> DataFrame:
    """Per file: parse status ('object', 'array', 'bad') and header fields."""
    return read_headers(files)


def explode_snapshots(files: DataFrame, keep=("path",)) -> DataFrame:
    """One row per aircraft element of every JSON-object file, stamped with ``now``
    (0 when the file has none). Texts are the members as written, whatever their kind."""
    fields = {
        "hex": "text", "r": "text", "t": "text", "alt_baro": "text", "gs": "double", "emergency": "text", "lat": "double", "lon": "double",
    }
    return read_reports(files, keep, fields).drop("timed_file").withColumn("now", F.coalesce("now", F.lit(0.0)))


def _stamped(files: DataFrame, keep, fields: dict[str, str], **options) -> DataFrame:
    """Reports with ``icao``, a resolved ``timestamp`` and the position ``id``.

    A bare JSON array is the aircraft list of a file without ``now``. timestamp = the element's
    own, else non-zero ``now``, else the element's ``seen`` when no element of that file has a timestamp.
    """
    reports = read_reports(files, keep, {"hex": "text", "timestamp": "double", **fields}, bare_arrays=True, **options)
    resolved = F.coalesce("timestamp", F.when(F.col("now") != 0, F.col("now")), F.when(~F.col("timed_file"), F.col("seen")))
    stamped = reports.withColumn("timestamp", resolved).withColumnRenamed("hex", "icao")
    return stamped.withColumn("id", position_id(F.col("icao"), F.col("timestamp")))


def feed_reports(files: DataFrame, keep=("path", "landed_at")) -> DataFrame:
    """Silver reports as the history load builds them, with every field of the feed.

    Members without a column of their own are listed in ``other_fields`` and kept in ``other``, a JSON object.
    A file that does not parse gives one row without a ``pos``.
    """
    return _stamped(files, keep, FEED_FIELDS, others=True, unreadable=True).select(
        *keep, "pos", "icao", "timestamp", "id", *FEED_FIELDS, "other_fields", "other", "now", utc_day(F.col("timestamp")).alias("day")
    )


def normalize_snapshots(files: DataFrame, keep=("path", "landed_at")) -> DataFrame:
    """The part of silver reports that positions are made of, with ``alt_baro`` as written."""
    fields = {"seen": "double", "lat": "double", "lon": "double", "alt_baro": "text"}
    return _stamped(files, keep, fields).select(*keep, "pos", "icao", "timestamp", "id", "lat", "lon", "alt_baro")


def snapshot_positions(files: DataFrame) -> DataFrame:
    """Positions of every element with an address in files that carry ``now``, ranked
    per aircraft by (timestamp, path, pos)."""
    reports = read_reports(files, ("path",), {"hex": "text", "lat": "double", "lon": "double"})
    rows = reports.filter(F.col("now").isNotNull() & F.col("hex").isNotNull()).select(
        F.col("hex").alias("icao"), F.col("now").alias("timestamp"), "lat", "lon", "path", "pos"
    )
    order = [F.asc_nulls_last("timestamp"), F.asc("path"), F.asc("pos")]
    return rank_within(rows, "icao", order).select("icao", "timestamp", "lat", "lon", "path", "pos", "rank")


def snapshot_field_coverage(files: DataFrame) -> DataFrame:
    """Per day and member name: how many object elements carry it, and their share."""
    objects = read_reports(files, ("path",), {}, others=True).filter(F.col("other").isNotNull()).select(
        folder_day(F.col("path")).alias("day"), "other_fields"
    )
    totals = objects.groupBy("day").agg(F.count(F.lit(1)).alias("elements"))
    present = objects.select("day", F.explode("other_fields").alias("field")).groupBy(
        "day", "field"
    ).agg(F.count(F.lit(1)).alias("present"))
    return present.join(totals, "day").select(
        "day", "field", "present", "elements", (F.col("present") / F.col("elements")).alias("share")
    )


def bronze_reports(files: DataFrame) -> DataFrame:
    """Newly landed reports in the history's layout: source_file is the path without
    its leading 'bronze/'."""
    exploded = explode_snapshots(files)
    return exploded.withColumn(
        "source_file", F.regexp_replace(F.col("path"), r"^bronze/", "")
    ).drop("path")
