"""Global ranks and pages over large ordered tables without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.runtime import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order``, over all rows.

    The rows are range-partitioned and sorted within partitions, then pinned with a
    checkpoint so that the partition layout is fixed. Each row's index within its
    partition comes from ``monotonically_increasing_id``; per-partition counts (one
    row per partition) give the offsets. ``order`` must be a total order for ranks
    to be deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    laid_out = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    located = laid_out.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, so a single ordered window is fine here.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = located.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop(
        "_mid", "_part", "_local", "_offset"
    )


def page_requests(requests: DataFrame, list_size) -> DataFrame:
    """One row per (request_id, rank) a page asks for, clipped to the list's size.

    Page ``page`` of size ``num_results`` covers 0-based offsets ``page*num_results``
    to ``page*num_results + num_results - 1``; ``list_size`` is a Column (per-request
    list length) or a number. The rows generated are bounded by the output.
    """
    size = list_size if isinstance(list_size, Column) else F.lit(list_size)
    # Compared by division: the offsets of a page far past the end would overflow.
    inside = (F.col("num_results") > 0) & (size > 0) & (F.col("page") <= F.floor((size - 1) / F.nullif(F.col("num_results"), F.lit(0))))
    lo = F.when(inside, F.col("page") * F.col("num_results") + 1)
    hi = F.when(inside, lo - 1 + F.least(F.col("num_results"), size - lo + 1))
    return requests.filter(inside).withColumn("rank", F.explode(F.sequence(lo, hi).cast("array<bigint>")))


def rank_within(df: DataFrame, key: str, order: list, name: str = "rank") -> DataFrame:
    """Adds ``name``: 1-based rank inside each ``key`` group in ``order``.

    Computed as a global rank in (key, order) minus the group's first global rank, so
    a group holding a large share of all rows is still ranked by many tasks.
    """
    ranked = global_rank(df, [F.asc(key), *order], name="_g")
    firsts = ranked.groupBy(key).agg(F.min("_g").alias("_first"))
    return ranked.join(firsts, key).withColumn(name, F.col("_g") - F.col("_first") + 1).drop("_g", "_first")


def paginate(df: DataFrame, order: list, num_results: int, page: int) -> DataFrame:
    """One zero-based page of ``df`` in ``order``: rows ``page*num_results`` onwards.

    Planned as a top-k (each task keeps at most ``(page+1)*num_results`` rows), so no
    full sort of the table is needed. Negative arguments are rejected.
    """
    if num_results < 0 or page < 0:
        raise ValueError("num_results and page must not be negative")
    return df.orderBy(*order).offset(page * num_results).limit(num_results)
