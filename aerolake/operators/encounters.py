"""Pairs of airborne aircraft that came close to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import decimal_text_to_double, folder_day
from aerolake.operators.tracks import EARTH_RADIUS_KM, haversine_km

NEAR_KM = 18.52  # ten nautical miles

# Edge of a cell, in multiples of the distance looked for. Larger cells are looked into
# by fewer reports from outside, but hold more pairs that are too far apart.
CELL = 3


def close_encounters(obs: DataFrame, near_km: float = NEAR_KM) -> DataFrame:
    """One row per day and pair of addresses that met: in how many snapshots, and the nearest meeting.

    Reports of one snapshot are joined by cubic cells in space rather than by degrees, so that
    the poles and the 180th meridian are places like any other. Each report lies in one cell and
    looks into all cells within ``near_km``; the distance then decides. Reports on the ground, or
    without a position or an altitude, do not count.
    """
    altitude = decimal_text_to_double(F.col("alt_baro"))
    up = (
        obs.select("source_file", "hex", "lat", "lon", altitude.alias("alt"))
        .filter(F.col("hex").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("alt").isNotNull())
        .distinct()
    )
    lat, lon = F.radians("lat"), F.radians("lon")
    # No two points lie farther apart along an axis than they do on the sphere.
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = up.withColumns({name: value * EARTH_RADIUS_KM for name, value in axes.items()})
    edge = CELL * near_km
    home = placed.select("source_file", *[F.floor(F.col(c) / edge).alias(c) for c in axes], F.struct("hex", "lat", "lon", "alt").alias("a"))
    looking = placed.select("source_file", *axes, F.struct("hex", "lat", "lon", "alt").alias("b"))
    for c in axes:
        looking = looking.withColumn(c, F.explode(F.sequence(F.floor((F.col(c) - near_km) / edge), F.floor((F.col(c) + near_km) / edge))))
    distance = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    met = (
        home.join(looking, ["source_file", *axes])
        .filter(F.col("a.hex") < F.col("b.hex"))
        .select("source_file", F.col("a.hex").alias("hex_a"), F.col("b.hex").alias("hex_b"), distance.alias("distance_km"),
                F.abs(F.col("a.alt") - F.col("b.alt")).alias("altitude_gap_ft"))
        .filter(F.col("distance_km") <= near_km)
    )
    pair = ("hex_a", "hex_b")
    per_snapshot = met.groupBy("source_file", *pair).agg(F.min(F.struct("distance_km", "altitude_gap_ft")).alias("m"))
    return per_snapshot.groupBy(folder_day(F.col("source_file")).alias("day"), *pair).agg(
        F.count(F.lit(1)).alias("snapshots"), F.min(F.struct("m.distance_km", "m.altitude_gap_ft", "source_file")).alias("n")
    ).select("day", *pair, "snapshots", "n.distance_km", "n.altitude_gap_ft", "n.source_file")
