"""Positions laid out by place and time, and map requests answered from that layout."""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import nan_to_null, utc_day
from aerolake.sinks.tables import write_layer

TILE_DEGREES = 20
_BITS = 5  # enough for 18 tiles around the globe
_FINE = 1 << 10  # steps of the curve within a tile, on each axis


@dataclass(frozen=True)
class AreaRequest:
    """A named area in degrees and a time window in UTC, its end exclusive. West of east unless it crosses the 180th meridian."""

    name: str
    south: float
    north: float
    west: float
    east: float
    start: datetime.datetime
    end: datetime.datetime

    def seconds(self) -> tuple[float, float]:
        return tuple(t.replace(tzinfo=datetime.timezone.utc).timestamp() for t in (self.start, self.end))


def _interleaved(x: Column, y: Column, bits: int) -> Column:
    """Position on a Z-order curve: the bits of two whole numbers in turn, so that near places have near numbers."""
    return sum(
        (F.shiftleft(F.shiftright(v, b).bitwiseAND(F.lit(1)), 2 * b + k) for b in range(bits) for k, v in enumerate((x, y))), F.lit(0)
    )


def _step(degrees: float, low: float, size: float, last: int) -> int:
    return min(last, max(0, math.floor((degrees - low) / size)))


def _tile_number(row: int, column: int) -> int:
    return sum((v >> b & 1) << (2 * b + k) for b in range(_BITS) for k, v in enumerate((column, row)))


def write_by_place(positions: DataFrame, path: str) -> None:
    """Write all positions in folders of UTC day and twenty-degree tile, in the order of a finer curve within each.

    A busy tile is split over several files, whose statistics tell them apart. Positions without coordinates have a
    folder of their own.
    """
    lat, lon = nan_to_null(F.col("lat")), nan_to_null(F.col("lon"))

    def place(value: Column, low: float, size: float, last: int) -> Column:
        return F.least(F.lit(last), F.greatest(F.lit(0), F.floor((value - low) / size).cast("int")))

    rows, columns = 180 // TILE_DEGREES - 1, 360 // TILE_DEGREES - 1
    known = lat.isNotNull() & lon.isNotNull()
    tile = _interleaved(place(lon, -180, TILE_DEGREES, columns), place(lat, -90, TILE_DEGREES, rows), _BITS)
    fine = TILE_DEGREES / _FINE
    curve = _interleaved(
        F.pmod(place(lon, -180, fine, _FINE * (columns + 1) - 1), F.lit(_FINE)), F.pmod(place(lat, -90, fine, _FINE * (rows + 1) - 1), F.lit(_FINE)), 10
    )
    laid_out = positions.withColumns(
        {"day": utc_day(F.col("timestamp")), "tile": F.when(known, tile).otherwise(-1), "curve": F.when(known, curve)}
    )
    write_layer(laid_out, path, ("day", "tile"), sort_by=("curve", "timestamp"))


def positions_in_area(spark: SparkSession, path: str, request: AreaRequest) -> DataFrame:
    """The positions in an area and time window, from a table that ``write_by_place`` wrote.

    Only the folders of days and tiles that the request touches are read.
    """
    start, end = request.seconds()
    rows, columns = 180 // TILE_DEGREES - 1, 360 // TILE_DEGREES - 1
    south, north = (_step(x, -90, TILE_DEGREES, rows) for x in (request.south, request.north))
    west, east = (_step(x, -180, TILE_DEGREES, columns) for x in (request.west, request.east))
    crossing = request.west > request.east
    across = [*range(west, columns + 1), *range(east + 1)] if crossing else range(west, east + 1)
    tiles = sorted({_tile_number(row, column) for row in range(south, north + 1) for column in across})
    lon = F.col("lon")
    inside = (lon >= request.west) | (lon <= request.east) if crossing else lon.between(request.west, request.east)
    first, last = (datetime.datetime.fromtimestamp(t, datetime.timezone.utc).date() for t in (start, end))
    return spark.read.parquet(path).filter(
        F.col("day").between(F.lit(first), F.lit(last)) & F.col("tile").isin(tiles) & ~F.isnan("lat") & ~F.isnan("lon")
        & F.col("lat").between(request.south, request.north) & inside & (F.col("timestamp") >= start) & (F.col("timestamp") < end)
    ).select(F.lit(request.name).alias("request"), "id", "icao", "timestamp", "lat", "lon")
