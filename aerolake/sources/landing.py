"""Landing files from their URLs: fetching over the network, or from an archive kept as a table."""

from __future__ import annotations

import datetime
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from aerolake.runtime import send_with_tasks

send_with_tasks(__name__)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class LandingFailed(RuntimeError):
    """Files that a load was told to have could not be fetched."""


def land_files(manifest: DataFrame, partitions: int | None = None, timeout_seconds: float = 60.0) -> DataFrame:
    """Fetch every ``url`` of ``manifest`` (columns ``url``, ``path``) on the executors.

    Returns one row per URL with the bytes as ``content`` and ``status`` 'landed' or
    'error' (with the reason); failures never stop the other downloads. The number
    of partitions bounds the concurrent requests on the source, and a task holds one
    file at a time. Append the result to the bronze table with an ordinary Parquet write;
    ``require_all`` then stops a load that may not go on without some of them.
    """
    if partitions:
        manifest = manifest.repartition(partitions)
    schema = to_arrow_schema(LANDED_SCHEMA)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url, path in zip(batch.column("url").to_pylist(), batch.column("path").to_pylist()):
                content, status, error = None, "landed", None
                try:
                    with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                        content = response.read()
                except Exception as exc:
                    status, error = "error", f"{type(exc).__name__}: {exc}"
                landed = datetime.datetime.now(datetime.timezone.utc)
                row = (url, path, landed, None if content is None else len(content), content, status, error)
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

    return manifest.select("url", "path").mapInArrow(fetch, LANDED_SCHEMA)


def land_from_table(manifest: DataFrame, archive: DataFrame) -> DataFrame:
    """The rows ``land_files`` would give, answered by a table of (url, status, content).

    Only HTTP status 200 with content lands a file. A URL that the table lacks is an error.
    """
    answered = archive.select("url", F.col("status").alias("code"), F.when(F.col("status") == 200, F.col("content")).alias("content"))
    manifest = manifest.select("url", "path")
    missing = manifest.join(archive.select("url"), "url", "left_anti")
    answers = manifest.join(answered, "url").unionByName(missing, allowMissingColumns=True)
    landed = F.col("content").isNotNull()
    reason = F.coalesce(F.concat(F.lit("HTTP status "), F.col("code").cast("string")), F.lit("no such file"))
    return answers.select(
        "url",
        "path",
        F.current_timestamp().alias("landed_at"),
        F.length("content").cast("long").alias("size"),
        "content",
        F.when(landed, F.lit("landed")).otherwise(F.lit("error")).alias("status"),
        F.when(~landed, reason).alias("error"),
    )


def require_all(fetches: DataFrame) -> None:
    """Raise ``LandingFailed``, naming the first failures, unless every fetch landed its file."""
    failed = fetches.filter(F.col("status") != "landed")
    first = failed.select("url", "error").orderBy("url").limit(5).collect()
    if first:
        reasons = "; ".join(f"{r['url']}: {r['error']}" for r in first)
        raise LandingFailed(f"{failed.count()} files could not be fetched: {reasons}")
