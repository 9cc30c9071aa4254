"""Grid cells, great-circle distances, and tile keys that turn proximity joins into equi-joins."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.config import RESOLUTION, SERVICE_AREA, BoundingBox
from hazardgrid.functions import double

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

_WORLD_BOUNDS = BoundingBox(south=-90, north=90, west=-180, east=180)


class Position(NamedTuple):
    """A pair of latitude and longitude column names."""

    lat: str
    lng: str


def position(prefix: str) -> Position:
    """Return the column names ``<prefix>lat`` and ``<prefix>lng``."""
    return Position(f"{prefix}lat", f"{prefix}lng")


# Coordinate columns for a row's own position and for its cell centre.
ROW_POSITION = position("")
GRID_POSITION = position("grid_")


def validate_location(lat: float | str, lng: float | str) -> tuple[float, float]:
    """Parse a latitude and longitude, raising ``ValueError`` if non-numeric or out of range."""
    try:
        location = float(lat), float(lng)
    except (TypeError, ValueError):
        raise ValueError(
            f"latitude and longitude must be numbers, not {lat!r}, {lng!r}"
        ) from None
    if not (abs(location[0]) <= 90 and abs(location[1]) <= 180):
        raise ValueError(f"{lat}, {lng} is not a position on the globe")
    return location


def in_box(point: Position = ROW_POSITION, box: BoundingBox = SERVICE_AREA) -> Column:
    """Check whether a position is in the bounding box. Never true for a null or NaN coordinate."""
    return F.expr(f"""
        {point.lat} >= {double(box.south)} AND {point.lat} <= {double(box.north)}
        AND {point.lng} >= {double(box.west)} AND {point.lng} <= {double(box.east)}""")


def is_valid_position(point: Position = ROW_POSITION) -> Column:
    """Check whether a position has a valid latitude and longitude. Never returns null."""
    return in_box(point, _WORLD_BOUNDS).eqNullSafe(True)


def round_to(value: str, decimals: int) -> Column:
    """Round half up in double arithmetic, several times faster than the decimal-based ``round``."""
    return F.expr(f"floor(({value}) * 1e{decimals} + 0.5D) / 1e{decimals}")


def cell_number(coordinate: str, resolution: float = RESOLUTION) -> Column:
    """Return the row or column index of the cell with the nearest centre.

    Floating-point division is part of the spec: 119.195 / 0.01 is just below .5 and rounds down.
    """
    return F.expr(_cell_number(coordinate, double(resolution)))


def cell_centre(cell_index: str, resolution: float = RESOLUTION) -> Column:
    """Return the centre coordinate of a grid row or column."""
    return round_to(f"{cell_index} * {double(resolution)}", 6)


def snap_to_grid(coordinate: str, resolution: float | str = RESOLUTION) -> Column:
    """Snap a coordinate to the nearest cell centre. ``resolution`` may be a column name."""
    cell_size = resolution if isinstance(resolution, str) else double(resolution)
    return round_to(f"{_cell_number(coordinate, cell_size)} * {cell_size}", 6)


def cell_id(point: Position = ROW_POSITION, resolution: float = RESOLUTION) -> Column:
    """Encode a position's cell as a long, which Spark sorts and partitions better than two doubles."""
    return _pack_cell_id(
        *(_cell_number(coordinate, double(resolution)) for coordinate in point)
    )


def distance_km(start: Position, end: Position) -> Column:
    """Return the haversine distance between two positions."""
    sine = f"sqrt({_haversine(start, end)})"
    # For antipodal points, rounding error can push the sine above 1, where asin returns NaN.
    return F.expr(
        f"{double(2 * EARTH_RADIUS_KM)} * nanvl(asin({sine}), {sine} * pi() / 2)"
    )


def within_km(
    start: Position, end: Position, radius_km: float, area: BoundingBox = SERVICE_AREA
) -> Column:
    """Check whether two positions in ``area`` are within ``radius_km`` of each other.

    In planar coordinates, the search boundary lies between an inner and an outer ellipse. Only the
    few pairs that fall between them need the exact haversine check.
    """
    lat_radius, max_lng_radius = reach_in_degrees(radius_km, area)
    min_abs_lat = max(area.south - lat_radius, -area.north - lat_radius, 0)
    min_lng_radius = lat_radius / math.cos(math.radians(min_abs_lat))
    outer, inner = (
        f"pow(({end.lat} - {start.lat}) * {double(1 / lat_radius)}, 2)"
        f" + pow(({end.lng} - {start.lng}) * {double(1 / lng_radius)}, 2)"
        for lng_radius in (max_lng_radius, min_lng_radius)
    )
    exact_check = f"{_haversine(start, end)} <= {double(_km_to_haversine(radius_km))}"
    return F.expr(f"{outer} <= 1 AND ({inner} <= 0.999D OR {exact_check})")


def may_be_within_km(
    lat_gap: str, lng_gap: str, max_abs_lat: str, radius_km: float
) -> Column:
    """Check whether positions with the given minimum gaps in degrees could be within ``radius_km``.

    ``max_abs_lat`` is an upper bound on the absolute latitude of both positions.
    """
    return F.expr(f"""
        pow(sin(radians({lat_gap}) / 2), 2)
            + pow(cos(radians({max_abs_lat})) * sin(radians({lng_gap}) / 2), 2)
        <= {double(_km_to_haversine(radius_km) * (1 + 1e-12))}""")


def to_millimetres(distance: str) -> Column:
    """Convert kilometres to whole millimetres so that floating-point error cannot break ties."""
    return F.expr(f"floor({distance} * 1e6 + 0.5D)")


def reach_in_degrees(
    radius_km: float, area: BoundingBox = SERVICE_AREA
) -> tuple[float, float]:
    """Return upper bounds on the latitude and longitude span of ``radius_km`` across ``area``."""
    lat_radius = radius_km / KM_PER_DEGREE * 1.0001
    max_abs_lat = max(abs(area.south), abs(area.north)) + lat_radius
    if not 0 < lat_radius <= 1 or max_abs_lat >= 90:
        raise ValueError(
            f"the reach must be above 0 and at most 111 km, not {radius_km}"
        )
    return lat_radius, lat_radius / math.cos(math.radians(max_abs_lat))


@dataclass(frozen=True)
class Tiling:
    """Spatial join keys for finding positions within ``reach_km`` of each other.

    Key one side of the join with ``tile`` and explode the other with ``probes``. Every pair within
    the radius then matches on exactly one key. ``width`` is the tile size as a multiple of the
    radius and must be at least 2: wider tiles mean less row replication but more candidate pairs.
    """

    reach_km: float
    width: float = 2.0
    area: BoundingBox = SERVICE_AREA

    def tile(self, point: Position = ROW_POSITION) -> Column:
        """Return the key of the tile that contains the position."""
        row, column = self._in_tiles(point)
        return _pack_cell_id(f"floor({row})", f"floor({column})")

    def probes(self, df: DataFrame, point: Position = ROW_POSITION) -> DataFrame:
        """Explode each row into one per candidate ``tile`` for its search radius, at most four."""
        radius = double(1 / self.width)
        for name, tile_coord in zip(("_row", "_column"), self._in_tiles(point)):
            tile_range = f"sequence(floor({tile_coord} - {radius}), floor({tile_coord} + {radius}))"
            df = df.selectExpr("*", f"explode({tile_range}) AS {name}")
        return df.withColumn("tile", _pack_cell_id("_row", "_column")).drop(
            "_row", "_column"
        )

    def _in_tiles(self, point: Position) -> list[str]:
        radii = reach_in_degrees(self.reach_km, self.area)
        return [
            f"{name} / {double(self.width * radius)}"
            for name, radius in zip(point, radii)
        ]


def _pack_cell_id(row: str, column: str) -> Column:
    return F.expr(f"shiftleft({row}, 32) + {column}")


def _cell_number(coordinate: str, cell_size: str) -> str:
    return f"floor({coordinate} / {cell_size} + 0.5D)"


def _haversine(start: Position, end: Position) -> str:
    """Return SQL for the squared sine of half the central angle between two positions."""
    lat_term = f"pow(sin(radians({end.lat} - {start.lat}) / 2), 2)"
    lng_term = f"pow(sin(radians({end.lng} - {start.lng}) / 2), 2)"
    return (
        f"{lat_term} + cos(radians({start.lat})) * cos(radians({end.lat})) * {lng_term}"
    )


def _km_to_haversine(kilometres: float) -> float:
    return math.sin(kilometres / EARTH_RADIUS_KM / 2) ** 2
