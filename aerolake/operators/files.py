"""Landed snapshot files: inventory, batches, lateness, manifests and decoding results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import (
    base_name,
    dated_name,
    day_folder,
    day_start_epoch,
    folder_day,
    slot_file_name,
    slot_seconds,
)
from aerolake.sources.listing import listing_links, page_order
from aerolake.sources.snapshots import GZIP_MAGIC

MAX_SLOTS_PER_DAY = 17280  # one snapshot every 5 seconds
ARCHIVE_BASE_URL = "https://adsb-archive.example.net/data/readsb-hist/"


def is_gzip(content) -> F.Column:
    return F.substring(content, 1, 2) == F.lit(bytearray(GZIP_MAGIC))


def file_inventory(files: DataFrame) -> DataFrame:
    """Files and bytes per day, split by actual compression (magic bytes, not name)."""
    return files.groupBy(folder_day(F.col("path")).alias("day"), is_gzip(F.col("content")).alias("gzipped")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.length("content")).cast("long").alias("bytes"),
        F.count(F.when(F.col("path").endswith(".gz"), 1)).alias("named_gz"),
    )


def first_files(files: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` files of each day by base name, then path: a daily batch.

    Planned as a per-group top-n, so each task keeps at most ``n`` rows per day.
    """
    dated = files.select("path", folder_day(F.col("path")).alias("day"), base_name(F.col("path")).alias("base"))
    w = Window.partitionBy("day").orderBy("base", "path")
    ranked = dated.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("day", F.col("rank").cast("long").alias("rank"), "path")


def snapshot_time(path) -> F.Column:
    """Midnight of the path's date folder plus the HHMMSS of its file name."""
    secs = day_start_epoch(folder_day(path)) + slot_seconds(base_name(path))
    return F.timestamp_seconds(secs)


def late_snapshot_files(files: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Files that landed more than ``max_delay_seconds`` after, or before, their slot."""
    snap = snapshot_time(F.col("path"))
    delay = F.floor(
        (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("snapshot_time"))) / F.lit(1_000_000)
    ).cast("long")
    timed = files.select("path", snap.alias("snapshot_time"), "landed_at").withColumn("delay_seconds", delay)
    return timed.filter((F.col("delay_seconds") > max_delay_seconds) | (F.col("delay_seconds") < 0))


def snapshot_manifest(files: DataFrame, file_limit: int = 100, base_url: str = ARCHIVE_BASE_URL) -> DataFrame:
    """Expected snapshot names of every day present in ``files``: slot i is HHMMSS of
    5*i seconds after midnight, for the first ``file_limit`` slots (at most 17,280)."""
    n = max(0, min(int(file_limit), MAX_SLOTS_PER_DAY))
    days = files.select(folder_day(F.col("path")).alias("day")).filter(F.col("day").isNotNull()).distinct()
    slots = days.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))) if n else days.withColumn("slot", F.lit(None).cast("long")).filter("false")
    named = slots.withColumn("file_name", slot_file_name(F.col("slot")))
    return named.withColumn(
        "url", F.concat(F.lit(base_url), day_folder(F.col("day")), F.lit("/"), F.col("file_name"))
    )


def listed_files(pages: DataFrame) -> DataFrame:
    """Listed snapshot links, first occurrence of each URL per day, with listing order.

    Columns: day, url, file_name, shard, page, page_url, link_pos.
    """
    links = listing_links(pages)
    shard, page = page_order(F.col("page_url"))
    dated = links.select(
        folder_day(F.col("url")).alias("day"), "url", "file_name", shard.alias("shard"), page.alias("page"),
        "page_url", "link_pos",
    )
    first = dated.groupBy("day", "url").agg(
        F.min(F.struct("shard", "page", "page_url", "link_pos", "file_name")).alias("f")
    )
    return first.select("day", "url", "f.file_name", "f.shard", "f.page", "f.page_url", "f.link_pos")


def unlanded_files(pages: DataFrame, files: DataFrame, first_n: int | None = None) -> DataFrame:
    """Listed files whose dated name (YYYY/MM/DD/name) no landed path ends with.

    With ``first_n`` only the first ``first_n`` listed files of each day are
    considered before the landed ones are removed.
    """
    listed = listed_files(pages)
    if first_n is not None:
        listed = listed.withColumn("_k", _listing_rank(listed)).filter(F.col("_k") <= first_n).drop("_k")
    listed = listed.withColumn(
        "_key", F.concat(day_folder(F.col("day")), F.lit("/"), F.col("file_name"))
    )
    landed = files.select(dated_name(F.col("path")).alias("_key")).distinct()
    return listed.join(landed, "_key", "left_anti").drop("_key")


def _listing_rank(df: DataFrame) -> F.Column:
    w = Window.partitionBy("day").orderBy("shard", "page", "page_url", "link_pos")
    return F.row_number().over(w)


def pending_files(pages: DataFrame, files: DataFrame, limit: int = 100, limit_first: bool = False) -> DataFrame:
    """Per day, the first ``limit`` listed files not yet landed, in listing order.

    By default landed files are removed first, so each run takes the next ``limit``
    files (the history load). With ``limit_first`` the first ``limit`` listed files
    are taken and landed ones removed, so a rerun adds nothing (the gold load).
    """
    pending = unlanded_files(pages, files, first_n=limit if limit_first else None)
    ranked = pending.withColumn("rank", _listing_rank(pending))
    return ranked.filter(F.col("rank") <= limit).select(
        "day", F.col("rank").cast("long").alias("rank"), "url", "file_name"
    )


def history_backlog_runs(pages: DataFrame, files: DataFrame, per_run: int = 100) -> DataFrame:
    """The run in which repeated ``per_run``-file history runs would fetch each pending file.

    Each run lands the first ``per_run`` pending files of each day in listing order, so
    the k-th pending file of a day (from 1) goes in run ceil(k / per_run); runs stop
    when no pending file remains.
    """
    pending = unlanded_files(pages, files)
    ranked = pending.withColumn("_k", _listing_rank(pending))
    run = (F.floor((F.col("_k") - 1) / per_run) + 1).cast("long")
    return ranked.select("day", "file_name", "url", run.alias("run"))
