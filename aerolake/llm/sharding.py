"""Sharding by jump consistent hashing: a key's shard follows from the key and the number of shards.

No table of ranges or ring positions is kept. When shards are appended, a key stays where it
is or moves to one of the new shards, so only the fraction that these must hold is copied.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which the rows of a shard are numbered, each by a task of its own.
SLICES = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key.

    A key jumps from shard to shard as their number grows; its generator tells at which
    number it jumps next, so it takes about ln(shards) steps.
    """
    state = keys.astype(np.uint64)
    found = np.zeros(len(state), np.int32)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target = np.floor((found[moving] + 1.0) * (2.0**31 / draw))
        moving, target = moving[target < shards], target[target < shards]
        found[moving] = target
    return found


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row by its hashed ``key``."""
    return F.pandas_udf(lambda keys: pd.Series(jump_hash(keys.to_numpy(), shards)), "int")(key)


def place(rows: DataFrame, key: str, shards: int, ties: tuple[str, ...] = (), grown: int | None = None) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Slots follow hashes, so each shard is in random order, the same in every run. ``ties``
    are columns that tell apart rows with one key. Rows without a key are dealt by their ties, so
    that many of them do not fill one shard. With ``grown``, ``grown_shard`` is the shard once
    there are so many. Columns that have these names already are replaced.
    """
    dice = F.xxhash64(F.lit("slot"), key, *ties)
    keyed = rows.drop("shard", "slot", "grown_shard").withColumns(
        {"__key": F.when(F.col(key).isNull(), dice).otherwise(F.xxhash64(key)), "__dice": dice}
    )
    placed = keyed.withColumns({"shard": shard_of(F.col("__key"), shards), "__slice": F.pmod("__dice", F.lit(SLICES))})
    if grown is not None:
        placed = placed.withColumn("grown_shard", shard_of(F.col("__key"), grown))
    inside = Window.partitionBy("shard", "__slice").orderBy("__dice", key, *ties)
    earlier = Window.partitionBy("shard").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("shard", "__slice").agg(F.count(F.lit(1)).alias("__rows")).select(
        "shard", "__slice", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before")
    )
    numbered = placed.withColumn("__inner", F.row_number().over(inside) - 1).join(before, ["shard", "__slice"])
    return numbered.withColumn("slot", F.col("__before") + F.col("__inner")).select(
        *[c for c in placed.columns if not c.startswith("__")], "slot"
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """One folder per shard, its rows in the order of their slots; several tasks write a large shard."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
