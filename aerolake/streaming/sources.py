"""A bronze folder of landed snapshot files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def landed_files(
    spark: SparkSession,
    bronze_dir: str,
    dataset: str = "readsb-hist",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 1 << 30,
) -> DataFrame:
    """Stream of files under ``<bronze_dir>/<dataset>/`` in landing (modification) order.

    Columns match the bronze table: ``path`` (``bronze/<dataset>/YYYY/MM/DD/name``),
    ``landed_at`` (the file's modification time) and ``content``. One micro-batch takes about
    ``max_bytes_per_trigger`` of files, so a backlog of many small files needs few of them; with
    ``max_files_per_trigger`` it takes at most that many files instead. The checkpoint records
    which files were consumed, so a restarted query reads only new ones.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", max_bytes_per_trigger)
    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json*")
        .option(*limit)
        .load(f"{bronze_dir.rstrip('/')}/{dataset}")
    )
    relative = F.regexp_extract("path", rf"({dataset}/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[^/]+)$", 1)
    return stream.select(
        F.concat(F.lit("bronze/"), relative).alias("path"),
        F.col("modificationTime").alias("landed_at"),
        "content",
    )


def drain(spark: SparkSession, load: DataStreamWriter, path: str | None = None) -> None:
    """Run a load over landed files until it has taken every file there is.

    Spark looks up the files of each micro-batch, and those of the last one after a restart, with a
    task per file, up to 10,000. Starting these takes longer than reading small files, so that a
    load runs with a few such tasks per core instead.
    """
    before, enough = spark.conf.get(LISTING_TASKS), 4 * spark.sparkContext.defaultParallelism
    fewer = int(before) > enough
    if fewer:
        spark.conf.set(LISTING_TASKS, enough)
    try:
        load.trigger(availableNow=True).start(path).awaitTermination()
    finally:
        if fewer:
            spark.conf.set(LISTING_TASKS, before)
