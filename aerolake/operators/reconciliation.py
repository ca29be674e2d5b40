"""What went missing between the archive's listing and the served positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import dated_name, folder_day

PROBLEMS = ("missing", "unreadable", "unconverted")


def file_layers(links: DataFrame, headers: DataFrame, obs: DataFrame) -> DataFrame:
    """One row per file, named YYYY/MM/DD/name, of any layer: where it is, and what is wrong with it.

    ``links`` are listed URLs, ``headers`` the parse status of landed files, and ``obs`` the reports in silver.
    """
    no = F.lit(False)
    listed = links.select(dated_name(F.col("url")).alias("file"), F.lit(True).alias("listed"), no.alias("landed"), no.alias("silver"),
                          no.alias("bad"), no.alias("full"))
    landed = headers.select(dated_name(F.col("path")), no, F.lit(True), no, F.col("status") == "bad", F.coalesce(F.col("aircraft") > 0, no))
    silver = obs.select("source_file").distinct().select(dated_name(F.col("source_file")), no, no, F.lit(True), no, no)
    layers = ("listed", "landed", "silver", "bad", "full")
    files = listed.union(landed).union(silver).filter("file <> ''").groupBy("file").agg(*[F.max(c).alias(c) for c in layers])
    return files.select(
        "file", folder_day(F.col("file")).alias("day"), "listed", "landed", "silver",
        (F.col("listed") & ~F.col("landed") & ~F.col("silver")).alias("missing"),
        F.col("bad").alias("unreadable"),
        (F.col("full") & ~F.col("silver")).alias("unconverted"),
    )


def load_reconciliation(files: DataFrame, updates: DataFrame, served: DataFrame) -> DataFrame:
    """Per day with a file, how many files each layer has and lacks, and how many positions are not served as loaded.

    ``updates`` are the positions that should be served, one row per id, with the ``source_file`` they come from.
    """
    counted = files.filter(F.col("day").isNotNull()).groupBy("day").agg(
        *[F.count(F.when(F.col(c), 1)).alias(c) for c in ("listed", "landed", "silver", *PROBLEMS)]
    )
    now = served.select("id", F.col("lat").alias("now_lat"), F.col("lon").alias("now_lon"), F.lit(True).alias("served"))
    compared = updates.select("id", "lat", "lon", folder_day(F.col("source_file")).alias("day")).join(now, "id", "left")
    same = F.col("lat").eqNullSafe(F.col("now_lat")) & F.col("lon").eqNullSafe(F.col("now_lon"))
    positions = compared.groupBy("day").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count(F.when(F.col("served").isNull(), 1)).alias("unserved"),
        F.count(F.when(F.col("served") & ~same, 1)).alias("outdated"),
    )
    return counted.join(positions, "day", "left").fillna(0, ["positions", "unserved", "outdated"])
