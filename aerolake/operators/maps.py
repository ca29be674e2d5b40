"""Flight-map data: labelled markers and a centre point per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import shortest_decimal_text

NOT_AVAILABLE = "N/A"


def map_markers(obs: DataFrame) -> DataFrame:
    """One labelled marker per report with both coordinates; missing labels read 'N/A'."""
    na = F.lit(NOT_AVAILABLE)
    return obs.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "source_file",
        "pos",
        "lat",
        "lon",
        F.coalesce(F.col("flight"), na).alias("callsign"),
        F.coalesce(F.col("alt_baro"), na).alias("altitude"),
        F.coalesce(shortest_decimal_text(F.col("gs")), na).alias("speed"),
        F.coalesce(F.col("t"), na).alias("type"),
    )


def map_center(obs: DataFrame) -> DataFrame:
    """Mean latitude and longitude of each snapshot; (0, 0) when either has no value."""
    agg = obs.groupBy("source_file").agg(
        F.avg("lat").alias("_lat"), F.avg("lon").alias("_lon"), F.count(F.lit(1)).alias("reports")
    )
    both = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    return agg.select(
        "source_file",
        F.when(both, F.col("_lat")).otherwise(F.lit(0.0)).alias("center_lat"),
        F.when(both, F.col("_lon")).otherwise(F.lit(0.0)).alias("center_lon"),
        "reports",
    )
