"""Spatial index of grid cells for radius and nearest-cell searches."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.config import RESOLUTION
from hazardgrid.functions import double, geo
from hazardgrid.joins import broadcast_if_small
from hazardgrid.schemas import CELL_KEYS

# Bounding box padding, to allow for cell centres being rounded to six decimals.
_MARGIN_DEGREES = 1e-6

# Tolerance for millimetre-level ties and for rounding error in near-antipodal distances.
_MARGIN_KM = 1e-3

# Great-circle distances are under 2**35 millimetres, which leaves 28 bits of a long for the slot.
_MAX_SLOTS = 2**28


@dataclass(frozen=True)
class CellIndex:
    """Grid cells keyed by ``slot``, their row-major index in the grid's bounding box.

    Slots increase west to east, then south to north. Nearby cells are found by an equi-join on a
    few slot ranges, which avoids a cross join with the whole grid.
    """

    cells: DataFrame
    size: int
    rows: range
    columns: range
    resolution: float

    @classmethod
    def of(cls, grid: DataFrame, resolution: float = RESOLUTION) -> "CellIndex":
        """Index a grid that was built at the given resolution."""
        row, column = (geo.cell_number(name, resolution) for name in CELL_KEYS)
        snap_error = F.greatest(
            *(
                F.abs(geo.snap_to_grid(name, resolution) - F.col(name))
                for name in CELL_KEYS
            )
        )
        metrics = grid.agg(
            F.count("*"),
            F.max(snap_error),
            F.min(row),
            F.max(row),
            F.min(column),
            F.max(column),
        )
        size, max_snap_error, south, north, west, east = (
            value or 0 for value in metrics.first()
        )
        if max_snap_error > _MARGIN_DEGREES / 2:
            raise ValueError(
                f"the grid was not built at a resolution of {resolution} degrees"
            )
        rows = range(south, north + 1)
        columns = range(west, east + 1)
        if len(rows) * len(columns) > _MAX_SLOTS:
            raise ValueError(
                f"the grid spans more than {_MAX_SLOTS} cells; use larger cells"
            )
        return cls(
            _with_slot(grid, rows, columns, resolution), size, rows, columns, resolution
        )

    def blocks(self, cells_per_side: int, *aggregates: Column) -> "CellIndex":
        """Aggregate cells into a coarser index of square blocks. ``cells_per_side`` must be odd."""
        resolution = cells_per_side * self.resolution
        rows, columns = (
            range(
                round(extent[0] / cells_per_side),
                round(extent[-1] / cells_per_side) + 1,
            )
            for extent in (self.rows, self.columns)
        )
        centre = (geo.snap_to_grid(name, resolution).alias(name) for name in CELL_KEYS)
        blocks = _with_slot(
            self.cells.groupBy(*centre).agg(*aggregates), rows, columns, resolution
        )
        return CellIndex(blocks, self.size, rows, columns, resolution)

    @property
    def half_diagonal_km(self) -> float:
        """Upper bound on the distance from a cell's centre to any point in the cell."""
        return self.resolution * geo.KM_PER_DEGREE / math.sqrt(2) + _MARGIN_KM

    def lookup(self) -> DataFrame:
        """Return the cells for joining on ``slot``, with a broadcast hint if small enough."""
        return broadcast_if_small(self.cells, self.size)

    def within(
        self, points: DataFrame, radius_km: Column, how: str = "inner"
    ) -> DataFrame:
        """Join points (``lat``, ``lng``) to the cells whose centre is within ``radius_km``.

        The result has the columns of both sides plus ``distance_km``. With ``how="left"`` every
        point is kept, and unmatched probes produce rows with a null ``slot``.
        """
        distance = geo.distance_km(geo.ROW_POSITION, geo.GRID_POSITION)
        return (
            self._probes(points, radius_km)
            .join(self.lookup(), F.expr("_probe = slot") & (distance <= radius_km), how)
            .withColumn("distance_km", distance)
            .drop("_probe")
        )

    def _probes(self, points: DataFrame, radius_km: Column) -> DataFrame:
        """Explode each point into one row per slot in its search bounding box (at least one row)."""
        is_searchable = geo.is_valid_position() & radius_km.between(0.0, math.inf)
        half_height = (
            F.least(radius_km / geo.KM_PER_DEGREE, F.lit(180.0)) + _MARGIN_DEGREES
        )
        # Search all longitudes if the circle nears a pole or can reach the grid from both sides.
        wraparound_lat = 89.9 if len(self.columns) * self.resolution < 180 else 0
        half_width = f"""
            CASE WHEN abs(lat) + _half_height >= {double(wraparound_lat)}
                THEN 360
                ELSE degrees(asin(try_divide(sin(radians(_half_height)), cos(radians(lat)))))
            END"""
        centre_lng = (self.columns[0] + self.columns[-1]) / 2 * self.resolution
        wrapped_lng = f"lng + 360 * rint(({double(centre_lng)} - lng) / 360)"
        rows = self._span("lat", "_half_height", self.rows)
        columns = self._span(wrapped_lng, "_half_width", self.columns)
        return (
            points.withColumn("_half_height", F.when(is_searchable, half_height))
            .selectExpr("*", f"{half_width} AS _half_width")
            .selectExpr("*", f"{columns} AS _columns")
            .selectExpr("*", f"explode_outer({rows}) AS _row")
            .selectExpr(
                "*", "explode_outer(if(_row IS NULL, NULL, _columns)) AS _column"
            )
            .selectExpr("*", f"_row * {len(self.columns)} + _column AS _probe")
            .drop("_half_height", "_half_width", "_columns", "_row", "_column")
        )

    def _span(self, centre: str, radius: str, extent: range) -> str:
        """Build SQL for the zero-based row or column indices within ``radius``; null if none."""
        cell_size = double(self.resolution)
        first = f"greatest(ceil(({centre} - {radius}) / {cell_size}) - {extent[0]}, 0)"
        last = f"least(floor(({centre} + {radius}) / {cell_size}) - {extent[0]}, {len(extent) - 1})"
        return f"if({radius} IS NOT NULL AND {first} <= {last}, sequence({first}, {last}), NULL)"


def distance_sort_key() -> Column:
    """Return a key sorting cells by distance in millimetres, then south to north, then west to east.

    The key is packed into one long so that selecting the nearest cell stays a hash aggregation.
    """
    return geo.to_millimetres("distance_km") * _MAX_SLOTS + F.col("slot")


def _with_slot(
    cells: DataFrame, rows: range, columns: range, resolution: float
) -> DataFrame:
    row, column = (geo.cell_number(name, resolution) for name in CELL_KEYS)
    return cells.withColumn(
        "slot", (row - rows[0]) * len(columns) + (column - columns[0])
    )
