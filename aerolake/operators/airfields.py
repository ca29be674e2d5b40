"""Airfields found from where aircraft stand and taxi, and the routes of flights between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import decimal_text_to_double
from aerolake.operators.components import components
from aerolake.operators.observations import dedup_reports, with_instant
from aerolake.operators.tracks import EARTH_RADIUS_KM, flight_instants
from aerolake.runtime import send_with_tasks
from aerolake.sinks.tables import stage

send_with_tasks(__name__)

SAME_FIELD_KM = 2.0


def _chord(km: float) -> float:
    """Straight distance on the unit sphere between points so far apart along it."""
    return float(2 * np.sin(km / EARTH_RADIUS_KM / 2))


def _within_reach(points: np.ndarray, others: np.ndarray, chord: float) -> np.ndarray:
    """Those of ``points`` that lie in the box around ``others``, widened by ``chord``."""
    return points[((points >= others.min(axis=0) - chord) & (points <= others.max(axis=0) + chord)).all(axis=1)]


def any_within(a: np.ndarray, b: np.ndarray, chord: float, block: int = 2000) -> bool:
    """Whether any of the points in ``a`` comes as near as ``chord`` to any in ``b``."""
    a = _within_reach(a, b, chord)
    b = _within_reach(b, a, chord) if len(a) else a
    for i in range(0, len(a), block):
        for j in range(0, len(b), block):
            apart = a[i : i + block, None, :] - b[None, j : j + block, :]
            if (np.einsum("ijk,ijk->ij", apart, apart) <= chord * chord).any():
                return True
    return False


def airfields(points: DataFrame, same_km: float = SAME_FIELD_KM) -> DataFrame:
    """(lat, lon, field_lat, field_lon) for each distinct ground point; a field is named by its point with the smallest lat, then lon.

    Points at most ``same_km`` apart belong to one field, also through others. All points of a small cube are
    that near to each other, so only cubes are linked: each with the few around it that hold a point near enough.
    Of a cube, the points within reach of the other are compared, some thousand at a time; the feed
    encodes ground positions in steps of more than a metre, which bounds the distinct ones in a cube.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    edge = _chord(same_km) / 3**0.5 * 0.999  # a cube's longest diagonal stays below the distance
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    located = points.select("lat", "lon").distinct().withColumns(axes)
    cube = F.array(*[F.floor(F.col(c) / edge) for c in axes])
    placed = stage(located.withColumn("cube", cube), "ground-points")
    cubes = placed.groupBy("cube").agg(F.collect_list(F.struct("x", "y", "z")).alias("points"))
    steps = F.array(*[F.array(*map(F.lit, (i, j, k))) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)])
    known = placed.select("cube").distinct()
    around = known.withColumn("step", F.explode(steps)).select(F.col("cube").alias("a"), F.zip_with("cube", "step", lambda c, s: c + s).alias("b"))
    pairs = around.join(known.withColumnRenamed("cube", "b"), "b", "left_semi")
    both = pairs.join(cubes.select(F.col("cube").alias("a"), F.col("points").alias("pa")), "a").join(
        cubes.select(F.col("cube").alias("b"), F.col("points").alias("pb")), "b"
    )
    chord = _chord(same_km)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrix(column: pa.Array, row: int) -> np.ndarray:
            values = column[row].values
            return np.stack([values.field(c).to_numpy() for c in range(3)], axis=1)

        for batch in batches:
            linked = [any_within(matrix(batch["pa"], i), matrix(batch["pb"], i), chord) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(linked, pa.bool_())) for c in (batch["a"], batch["b"])], names=["a", "b"])

    links = both.select("a", "b", "pa", "pb").mapInArrow(near, "a array<long>, b array<long>")
    roots = components(links).withColumnRenamed("node", "cube")
    grouped = placed.join(roots, "cube", "left").withColumn("root", F.coalesce("root", "cube"))
    named = grouped.groupBy("root").agg(F.min(F.struct("lat", "lon")).alias("field"))
    return grouped.join(named, "root").select("lat", "lon", F.col("field.lat").alias("field_lat"), F.col("field.lon").alias("field_lon"))


def flight_routes(obs: DataFrame) -> DataFrame:
    """Every flight with the airfields it left from and arrived at.

    The departure field is that of the last ground point before the first airborne report, the arrival field
    that of the first ground point after the last one; NULL where there is none. Flights are summed up by minima and maxima,
    never gathered, so one shared address costs no more than others.
    """
    reports = dedup_reports(with_instant(obs.select("hex", "source_file", "pos", "timestamp", "now", "lat", "lon", "alt_baro").filter("hex IS NOT NULL")))
    instants = flight_instants(obs)
    flight = ["hex", "flight_no"]
    at = F.struct("instant", "source_file", "pos").alias("at")
    placed = reports.join(instants.select("hex", "instant", "flight_no"), ["hex", "instant"]).select(*flight, at, "lat", "lon", "alt_baro")
    up = decimal_text_to_double(F.col("alt_baro")).isNotNull()
    flown = placed.filter(up).groupBy(*flight).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    standing = (F.col("alt_baro") == "ground") & F.col("lat").isNotNull() & F.col("lon").isNotNull()

    def end(chosen: Column) -> Column:
        return F.struct(chosen["lat"].alias("lat"), chosen["lon"].alias("lon"))

    point = F.struct("at", "lat", "lon")
    ends = placed.filter(standing).join(flown, flight).groupBy(*flight).agg(
        end(F.max(F.when(F.col("at") < F.col("first"), point))).alias("from"), end(F.min(F.when(F.col("at") > F.col("last"), point))).alias("to")
    )
    fields = stage(airfields(obs.filter(standing)), "airfields")
    times = instants.groupBy(*flight).agg(F.min("instant").alias("start_time"), F.max("instant").alias("end_time"))
    routes = times.join(ends, flight, "left")
    for name in ("from", "to"):
        named = fields.select(F.struct("lat", "lon").alias(name), F.col("field_lat").alias(f"{name}_lat"), F.col("field_lon").alias(f"{name}_lon"))
        routes = routes.join(named, name, "left")
    return routes.select(*flight, "start_time", "end_time", "from_lat", "from_lon", "to_lat", "to_lon")
