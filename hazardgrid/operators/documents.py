"""Build the nested JSON documents delivered to customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.config import RESOLUTION
from hazardgrid.functions import double, geo, scoring
from hazardgrid.operators.proximity import NEAREST_COLUMNS, SUMMARY_COLUMNS

_INVALID_MESSAGE = "lat must be a number within ±90 and lng a number within ±180"
_NO_DATA_MESSAGE = "No accidents are on record within this radius"

# A cell's closed, anticlockwise ring, as (east, north) offsets from its centre in half-cell units.
_CELL_RING_OFFSETS = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]


def build_risk_documents(risk_results: DataFrame) -> DataFrame:
    """Return ``point_id``, ``risk_level`` and a JSON ``answer`` for each ``location_risk`` row."""
    level = F.col("risk_level")
    radius = F.col("radius_km")
    finite_radius = F.when(F.abs(radius) < float("inf"), radius)
    query = _named_struct(lat=F.col("lat"), lng=F.col("lng"), radius_km=finite_radius)
    nearest = _named_struct(
        **{name.removeprefix("nearest_"): F.col(name) for name in NEAREST_COLUMNS}
    )
    result = F.struct(*SUMMARY_COLUMNS, nearest.alias("nearest_cell"))
    no_data_result = _named_struct(
        risk_score=F.lit(0),
        risk_level=level,
        message=F.lit(_NO_DATA_MESSAGE),
        nearby_cells=F.lit(0),
    )
    document = (
        F.when(
            level == scoring.INVALID, _to_json_document(error=F.lit(_INVALID_MESSAGE))
        )
        .when(
            level == scoring.NO_DATA,
            _to_json_document(query=query, result=no_data_result),
        )
        .otherwise(_to_json_document(query=query, result=result))
    )
    return risk_results.select("point_id", "risk_level", document.alias("answer"))


def with_geojson(cells: DataFrame, resolution: float = RESOLUTION) -> DataFrame:
    """Add a GeoJSON ``feature`` with the cell's polygon as geometry and all columns as properties."""

    def build_vertex(east: int, north: int) -> Column:
        lng = geo.round_to(f"grid_lng + {double(east * resolution / 2)}", 7)
        lat = geo.round_to(f"grid_lat + {double(north * resolution / 2)}", 7)
        return F.array(lng, lat)

    ring = F.array(*(build_vertex(*offset) for offset in _CELL_RING_OFFSETS))
    polygon = _named_struct(type=F.lit("Polygon"), coordinates=F.array(ring))
    feature = _to_json_document(
        type=F.lit("Feature"), geometry=polygon, properties=F.struct(*cells.columns)
    )
    return cells.withColumn("feature", feature)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _to_json_document(**fields: Column) -> Column:
    return F.to_json(_named_struct(**fields), {"ignoreNullFields": "false"})
