"""The scheduled history load: from the archive's listing to served positions in one call.

Bronze keeps every answer of the archive, under the day of its file: the bytes of landed files, and
the error of each failed fetch. That record decides what is still pending, so failed files are tried
again in later runs, and a load that stops midway goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import folder_day
from aerolake.operators.files import unlanded_files
from aerolake.plans.pipelines import history_ingest
from aerolake.sinks.tables import layer_path, rows_not_in, table_exists
from aerolake.sources.landing import LANDED_SCHEMA, require_all

DATASET = "readsb-hist"
RECORD_SCHEMA = T.StructType([*LANDED_SCHEMA, T.StructField("day", T.DateType()), T.StructField("run", T.LongType())])

#: Among reports sharing an id, that of the greatest URL, then array position wins, whenever their files landed.
FILE_ORDER = ("path", "pos")


def fetch_record(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch so far: the columns of landed files with the file's ``day`` and the ``run``."""
    path = layer_path(root, "bronze", DATASET)
    return spark.read.schema(RECORD_SCHEMA).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], RECORD_SCHEMA)


def failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Files that no fetch has landed yet: ``url``, the number of ``tries`` and the last ``error``."""
    tried = fetch_record(spark, root).groupBy("url").agg(
        F.max(F.col("status") == "landed").alias("landed"), F.count(F.lit(1)).alias("tries"), F.max_by("error", "run").alias("error")
    )
    return tried.filter(~F.col("landed")).drop("landed")


def pending(pages: DataFrame, earlier: DataFrame, record: DataFrame) -> DataFrame:
    """Listed files that neither an ``earlier`` load nor this one has landed, with the ``tries`` so far."""
    landed = record.filter(F.col("status") == "landed")
    tries = record.groupBy("url").agg(F.count(F.lit(1)).alias("tries"))
    left = rows_not_in(unlanded_files(pages, earlier), landed, ["url"]).join(tries, "url", "left")
    return left.withColumn("tries", F.coalesce("tries", F.lit(0)))


def history_load(
    spark: SparkSession,
    pages: DataFrame,
    earlier: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    root: str,
    positions_path: str,
    per_day: int | None = None,
    stop_on_failure: bool = False,
) -> None:
    """One run: fetch pending files into bronze, then load them into silver and the served positions.

    ``earlier`` is a table of files landed before, whose ``path`` ends in YYYY/MM/DD/name; they are not
    loaded again. ``fetch`` turns a manifest (``url``, ``path``) into landed files, as ``land_files`` does.
    With ``per_day``, a run takes at most so many files of each day: those tried least often, then in
    listing order. A failed fetch leaves its file pending; with ``stop_on_failure`` it also ends the load,
    after the other files have landed and before any position changes.
    """
    record = fetch_record(spark, root)
    run = (record.agg(F.max("run")).first()[0] or 0) + 1
    wanted = pending(pages, earlier, record)
    if per_day is not None:
        order = Window.partitionBy("day").orderBy("tries", "shard", "page", "page_url", "link_pos")
        wanted = wanted.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_day)
    answers = fetch(wanted.select("url", F.col("url").alias("path")))
    answers = answers.withColumns({"day": folder_day(F.col("url")), "run": F.lit(run)})
    answers.write.mode("append").partitionBy("day", "run").parquet(layer_path(root, "bronze", DATASET))
    record = fetch_record(spark, root)
    if stop_on_failure:
        require_all(record.filter(F.col("run") == run))
    # Files that a stopped run landed but did not load are taken along; the list has one row per run.
    loaded = layer_path(root, "loaded", DATASET)
    done = [r["run"] for r in spark.read.parquet(loaded).collect()] if table_exists(spark, loaded) else []
    history_ingest(spark, record.filter((F.col("status") == "landed") & ~F.col("run").isin(done)), root, positions_path, FILE_ORDER)
    record.select("run").distinct().filter(~F.col("run").isin(done)).write.mode("append").parquet(loaded)


def load_backlog(spark: SparkSession, pages: DataFrame, earlier: DataFrame, fetch: Callable, root: str, positions_path: str, **options) -> None:
    """Runs of ``history_load`` until every pending file has been tried."""
    while pending(pages, earlier, fetch_record(spark, root)).filter("tries = 0").limit(1).count():
        history_load(spark, pages, earlier, fetch, root, positions_path, **options)
