"""Which addresses belong to one airframe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.components import components


def airframe_groups(obs: DataFrame, clean_registry: DataFrame) -> DataFrame:
    """One row per address, seen or registered: the smallest address of its group, and the group's size.

    Addresses belong together when they carry a common registration, directly or through others.
    Registrations that are empty or white space tell nothing. Both are nodes of one graph, so a
    registration that many addresses carry costs one link per address.
    """
    carried = (
        obs.select(F.col("hex").alias("address"), F.col("r").alias("registration"))
        .union(clean_registry.select("icao", "registration"))
        .filter(F.col("address").isNotNull())
        .withColumn("registration", F.when(F.col("registration").rlike(r"(?U)\S"), F.col("registration")))
        .distinct()
    )
    # Marked so that every address sorts before every registration, and the root is an address.
    address, registration = F.concat(F.lit("a"), "address"), F.concat(F.lit("r"), "registration")
    grouped = components(carried.filter(F.col("registration").isNotNull()).select(address.alias("a"), registration.alias("b")))
    sizes = grouped.groupBy("root").agg(
        F.count(F.when(F.col("node").startswith("a"), 1)).alias("addresses"),
        F.count(F.when(F.col("node").startswith("r"), 1)).alias("registrations"),
    )
    named = grouped.filter(F.col("node").startswith("a")).join(sizes, "root")
    alone = F.col("root").isNull()
    return carried.select("address", address.alias("node")).distinct().join(named, "node", "left").select(
        "address",
        F.when(alone, F.col("address")).otherwise(F.substring("root", 2, 1 << 30)).alias("airframe"),
        F.when(alone, 1).otherwise(F.col("addresses")).cast("long").alias("addresses"),
        F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations"),
    )
