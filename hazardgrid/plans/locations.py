"""Location risk and proximity queries.

Given a ``results_dir``, these queries use the grid published there instead of computing one.
"""

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.config import DEFAULT_LAT, DEFAULT_LNG, DEFAULT_RADIUS_KM
from hazardgrid.functions.geo import round_to
from hazardgrid.operators import nearest, proximity, spacetime, streets
from hazardgrid.operators.documents import build_risk_documents
from hazardgrid.plans import inputs
from hazardgrid.runtime import resolve_output_folder
from hazardgrid.schemas import CELL_KEYS, RISK_RESPONSE
from hazardgrid.sources.results import write_responses, write_parquet


def location_risk(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the score, level, totals within the radius and nearest cell for each request."""
    return _answers(spark, data_dir, results_dir).select(
        "point_id", *RISK_RESPONSE.names
    )


def export_risk_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Write and return the customer-facing JSON response for each request."""
    documents = build_risk_documents(_answers(spark, data_dir, results_dir))
    return write_responses(
        documents, f"{resolve_output_folder(spark, out_dir)}/risk_answers"
    )


def radius_join(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Join each request to every scored cell within its radius."""
    index = inputs.index(spark, data_dir, results_dir)
    distance = round_to("distance_km", 3).alias("distance_km")
    pairs = proximity.radius_join(inputs.load_search_circles(spark, data_dir), index)
    return pairs.select(
        "point_id", *CELL_KEYS, distance, "total_accidents", "risk_score"
    )


def radius_summary(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compute the risk score, level and totals within each request's radius."""
    index = inputs.index(spark, data_dir, results_dir)
    return proximity.summarise_within_radius(
        inputs.load_search_circles(spark, data_dir), index
    )


def nearest_cell(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Find the nearest scored cell within each request's radius, omitting unmatched requests."""
    index = inputs.index(spark, data_dir, results_dir)
    return proximity.nearest_cell(inputs.load_search_circles(spark, data_dir), index)


def nearest_cells(
    spark: SparkSession, data_dir: str, count: int = 3, results_dir: str | None = None
) -> DataFrame:
    """Find the ``count`` nearest scored cells for each valid request, with no distance limit."""
    index = inputs.index(spark, data_dir, results_dir)
    return nearest.nearest_cells(inputs.load_points(spark, data_dir), index, count)


def request_coverage(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Report request volume and data coverage gaps by location."""
    index = inputs.index(spark, data_dir, results_dir)
    return proximity.compute_request_coverage(
        inputs.load_points(spark, data_dir), index
    )


def cell_distances(
    spark: SparkSession,
    data_dir: str,
    lat: float = DEFAULT_LAT,
    lng: float = DEFAULT_LNG,
    results_dir: str | None = None,
) -> DataFrame:
    """Compute the distance from a location to every scored cell."""
    grid = inputs.grid(spark, data_dir, results_dir=results_dir)
    return proximity.with_distance_to(grid.select(*CELL_KEYS, "risk_score"), lat, lng)


def cells_within(
    spark: SparkSession,
    data_dir: str,
    lat: float = DEFAULT_LAT,
    lng: float = DEFAULT_LNG,
    radius_km: float = DEFAULT_RADIUS_KM,
    results_dir: str | None = None,
) -> DataFrame:
    """Return the scored cells within ``radius_km`` of a location, nearest first."""
    grid = inputs.grid(spark, data_dir, results_dir=results_dir)
    return proximity.cells_within(grid, lat, lng, radius_km).select(
        "nearness_rank",
        *CELL_KEYS,
        "distance_km",
        "total_accidents",
        "risk_score",
        "risk_level",
    )


def recent_accidents_near_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recent accidents near each request, using only data available as of the request time."""
    accidents = inputs.accidents(spark, data_dir)
    return spacetime.recent_accidents_near_points(
        inputs.load_points(spark, data_dir), accidents
    )


def _answers(spark: SparkSession, data_dir: str, results_dir: str | None) -> DataFrame:
    index = inputs.index(spark, data_dir, results_dir)
    return proximity.location_risk(inputs.load_search_circles(spark, data_dir), index)


def street_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the scored road sections and match each request to the section it lies on."""
    sections = streets.build_road_sections(inputs.accidents(spark, data_dir))
    stored_sections = write_parquet(
        sections, f"{resolve_output_folder(spark, out_dir)}/road_sections"
    )
    return streets.street_risk(inputs.load_points(spark, data_dir), stored_sections)
