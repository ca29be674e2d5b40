"""Shared column expressions and staging for the text-corpus operators.

White space is the six ASCII characters space, tab, line feed, vertical tab, form feed
and carriage return; a word is a longest run of other characters.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.runtime import new_run_dir
from aerolake.sinks.tables import remove_own_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character untouched."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def text_key(text: Column) -> Column:
    """64-bit key of a text. With the document's id it names a row: rows equal in both
    are repeats of one document and get equal results."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


#: Folders of staged tables that this process has written and not deleted.
_folders: list[str] = []


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the cluster's shared work folder and read it back.

    Cuts lineage so that a lost executor costs a re-read, and gives later joins the
    measured size of what was written. Spark removes shuffle files once the driver's JVM has
    collected the plan that made them, so a collection follows each write: otherwise those
    of all steps pile up on the executors' disks.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    spark.sparkContext._jvm.System.gc()
    table = spark.read.schema(df.schema).parquet(path)
    table.staged_at = path
    _folders.append(path)
    return table


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of all frames that are out of reach, before a step that needs the disk."""
    gc.collect()
    time.sleep(0.5)  # the gateway passes released frames on to the JVM every tenth of a second
    spark.sparkContext._jvm.System.gc()


def discard(table: DataFrame) -> None:
    """Delete a staged table. Frames built on it can't be read afterwards, so what they are for must be written."""
    _folders.remove(table.staged_at)
    remove_own_folder(table.sparkSession, table.staged_at)


def discard_all(spark: SparkSession) -> None:
    """Delete every staged table of this process, once all results that rest on them are written."""
    while _folders:
        remove_own_folder(spark, _folders.pop())


def running_sum(steps: Column, chunk: int = 256) -> Column:
    """Inclusive running sums of an array of integers, in chunks so that long arrays stay cheap."""

    def sums(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array().cast("array<long>"),
            lambda done, x: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x)),
        )

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)

    def chunked(values: Column) -> Column:
        last = F.floor((F.size(values) - 1) / F.lit(chunk)).cast("int")
        parts = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * chunk + 1, F.lit(chunk)))
        return let(
            parts,
            lambda p: F.flatten(
                F.zip_with(
                    p,
                    let(sums(F.transform(p, total)), lambda ends: F.concat(F.array(F.lit(0).cast("long")), ends)),
                    lambda part, before: F.when(part.isNull(), F.array().cast("array<long>")).otherwise(
                        F.transform(sums(part), lambda x: x + before)
                    ),
                )
            ),
        )

    return F.when(F.size(steps) > 0, let(steps, chunked)).otherwise(F.array().cast("array<long>"))
