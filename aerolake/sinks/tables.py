"""Parquet table writers: day layers, partition replacement, write-if-absent and upsert.

Tables live at ``<root>/<layer>/<dataset>/day=YYYY-MM-DD/`` on any Hadoop file system.
Writes that touch some days use dynamic partition overwrite, so untouched days are
never rewritten. A single writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aerolake.runtime import new_run_dir


def layer_path(root: str, layer: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{dataset}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that several writes
    derive from rows computed once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint(df: DataFrame, *columns: str) -> str | None:
    """A name for the rows of ``df`` that depends on their values alone; None without rows."""
    hashes = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    rows, total = df.agg(F.count(F.lit(1)), hashes).first()
    return f"rows-{rows}-{int(total) % 2**64:016x}" if rows else None


def write_layer(
    df: DataFrame, path: str, partition_by: str | tuple[str, ...] | None = "day", sort_by: tuple[str, ...] = ()
) -> None:
    """Write ``df`` under ``path``, replacing only the partitions present in ``df``.

    Rows are sorted by ``sort_by`` (the first other column by default) within a partition,
    so that Parquet min/max statistics skip row groups on later lookups. Ranges of these
    keys are dealt to tasks, so a large day is written by several of them.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        folders = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        keys = [*folders, *(sort_by or [c for c in df.columns if c not in folders][:1])]
        writer = df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*folders)
    writer.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staged copy), on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or an empty DataFrame shaped like ``like``."""
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], like.schema)


def replace_partition(df: DataFrame, path: str, day, partition_col: str = "day") -> None:
    """Full refresh of one day: that day's partition becomes exactly ``df``'s rows of
    that day, and is cleared even when there are none."""
    rows = df.filter(F.col(partition_col) == F.lit(day))
    target = f"{path.rstrip('/')}/{partition_col}={day}"
    rows.drop(partition_col).write.mode("overwrite").parquet(target)


def write_if_absent(df: DataFrame, path: str, partition_col: str = "day") -> DataFrame:
    """Append the partitions of ``df`` that the table does not hold yet; existing
    partitions stay untouched. Returns the rows that were added."""
    spark = df.sparkSession
    if table_exists(spark, path):
        existing = spark.read.parquet(path).select(partition_col).distinct()
        df = df.join(existing, partition_col, "left_anti")
    df.write.mode("append").partitionBy(partition_col).parquet(path)
    return df


def latest_per_key(updates: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (the last one applied wins).

    A ``max`` over a struct led by the order columns, so repeated keys are combined
    map-side.
    """
    others = [c for c in updates.columns if c not in keys and c not in order_by]
    best = updates.groupBy(*keys).agg(F.max(F.struct(*order_by, *others)).alias("_u"))
    return best.select(*keys, *[F.col(f"_u.{c}").alias(c) for c in order_by + others])


def merge_rows(
    existing: DataFrame,
    updates: DataFrame,
    keys: list[str],
    update_cols: list[str],
    order_by: list[str] | None = None,
) -> DataFrame:
    """Upsert semantics as a full outer join.

    New keys are inserted; existing keys get ``update_cols`` from the update, even
    NULL; other columns keep the existing value. A new key takes every other column
    the update carries (such as a partition column derived from the key) and NULL for
    the rest. With ``order_by`` (columns stored in both), an update only replaces an
    existing row that is not newer by that order, so replays and out-of-order batches
    converge.
    """
    order_by = order_by or []
    carried = [c for c in updates.columns if c in existing.columns and c not in keys]
    upd = updates.select(*keys, *carried).withColumn("_matched", F.lit(True))
    cols = [c for c in existing.columns if c not in keys]
    old = existing.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in cols]).withColumn(
        "_present", F.lit(True)
    )
    joined = old.join(upd, keys, "full_outer")
    present = F.coalesce(F.col("_present"), F.lit(False))
    take_new = F.coalesce(F.col("_matched"), F.lit(False))
    if order_by:
        old_order = F.struct(*[F.col(f"_old_{c}") for c in order_by])
        new_order = F.struct(*[F.col(c) for c in order_by])
        old_unordered = F.col(f"_old_{order_by[0]}").isNull()
        take_new = take_new & (~present | old_unordered | (new_order >= old_order))
    out = []
    for c in existing.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols or c in order_by:
            out.append(F.when(take_new, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c))
        elif c in carried:
            out.append(F.when(present, F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(f"_old_{c}").alias(c))
    return joined.select(*out)


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: list[str],
    update_cols: list[str],
    order_by: list[str] | None = None,
    partition_col: str | None = None,
    dedup_order: list[str] | None = None,
) -> None:
    """Merge ``updates`` into the Parquet table at ``path`` by ``keys``.

    Updates are first reduced to one row per key (last by ``order_by`` wins). Columns in
    ``order_by`` are stored in the table and compared with the stored row; columns in
    ``dedup_order`` only choose among the updates and are not stored. For a
    table partitioned by ``partition_col`` (which must be fixed per key, as a day
    derived from the key is), only partitions the updates touch are read and
    rewritten: their values, such as days, are few and prune the table's folders. An
    unpartitioned table is rewritten through a staged copy beside it, which is removed
    only after the table is complete again.
    """
    order_by = order_by or []
    dedup_order = dedup_order or []
    if order_by or dedup_order:
        latest = latest_per_key(updates, keys, order_by + dedup_order).drop(*dedup_order)
    else:
        latest = updates.dropDuplicates(keys)
    if not table_exists(spark, path):
        target_cols = latest.columns
        existing = spark.createDataFrame([], latest.schema)
    else:
        existing = spark.read.parquet(path)
        target_cols = existing.columns
    for c in target_cols:
        if c not in latest.columns:
            latest = latest.withColumn(c, F.lit(None).cast(existing.schema[c].dataType))
    if partition_col:
        latest = stage(latest, "updates")
        values = [r[0] for r in latest.select(partition_col).distinct().collect()]
        touched = F.col(partition_col).isin([v for v in values if v is not None])
        if None in values:
            touched = touched | F.col(partition_col).isNull()
        existing = existing.filter(touched)
        merged = merge_rows(existing, latest, keys, update_cols, order_by)
        write_layer(merged, path, partition_col)
    else:
        merged = merge_rows(existing, latest, keys, update_cols, order_by)
        staged = f"{path.rstrip('/')}._staged-{uuid.uuid4().hex}"
        merged.write.parquet(staged)
        spark.read.parquet(staged).write.mode("overwrite").parquet(path)
        remove_own_folder(spark, staged)


def rows_not_in(rows: DataFrame, known: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """``rows`` whose keys ``known`` lacks; two NULLs are equal."""
    same = [F.col(f"n.{k}").eqNullSafe(F.col(f"k.{k}")) for k in keys]
    return rows.alias("n").join(known.select(*keys).alias("k"), same, "left_anti")


def insert_missing(existing: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """``existing`` plus candidate rows whose key it lacks (insert, do nothing on conflict)."""
    new = candidates.dropDuplicates(keys).join(existing.select(*keys), keys, "left_anti")
    return existing.unionByName(new.select(*existing.columns))


def read_layer(spark: SparkSession, root: str, layer: str, dataset: str, days=None) -> DataFrame:
    """A silver or gold dataset, optionally limited to some days; the day filter
    prunes partition folders before any file is opened."""
    df = spark.read.parquet(layer_path(root, layer, dataset))
    if days is not None:
        df = df.filter(F.col("day").isin([str(d) for d in days]))
    return df


class MissingKeyColumn(ValueError):
    """A load whose input lacks a key column of the target table."""


def conform_columns(df: DataFrame, wanted: list[str], required: list[str], on_missing: str = "skip"):
    """Keep the ``wanted`` columns that ``df`` has, with NaN turned into NULL.

    When a ``required`` (key) column is absent the load is skipped (returns None)
    or, with ``on_missing='raise'``, fails.
    """
    absent = [c for c in required if c not in df.columns]
    if absent:
        if on_missing == "raise":
            raise MissingKeyColumn(f"missing key columns: {absent}")
        return None
    kept = []
    for c in wanted:
        if c not in df.columns:
            continue
        kind = df.schema[c].dataType.simpleString()
        kept.append(F.when(~F.isnan(c), F.col(c)).alias(c) if kind in ("double", "float") else F.col(c))
    return df.select(*kept)
