"""Queries for derived risk maps: layers, rankings, surfaces, regions, roads and zones."""

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.operators import clusters, layers, regions, roads, surfaces, zones
from hazardgrid.plans import inputs
from hazardgrid.sources.tables import read_table


def risk_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build risk grids at five resolutions for zoomable maps."""
    return layers.risk_pyramid(inputs.accidents(spark, data_dir))


def condition_risk_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk grid for each daypart, for rain and for intersections."""
    return layers.condition_risk_grids(inputs.accidents(spark, data_dir))


def city_hotspots(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Find each city's highest-risk cells, with scores normalized per city."""
    return layers.city_hotspots(inputs.accidents(spark, data_dir), top)


def cell_leading_causes(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the most frequent accident causes in each cell."""
    return layers.cell_leading_causes(inputs.accidents(spark, data_dir), top)


def cell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by descending risk and compute their cumulative share of the total."""
    return layers.cell_percentiles(inputs.grid(spark, data_dir))


def rescore_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the grid with alternative severity weights and report each cell's rank change."""
    return layers.rescore_with_weights(inputs.load_raw_score_cells(spark, data_dir))


def smoothed_risk_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed risk surface that also covers accident-free cells near dangerous ones."""
    return surfaces.smoothed_risk_surface(inputs.load_raw_score_cells(spark, data_dir))


def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify cells in statistically significant clusters of high or low risk."""
    return surfaces.hotspot_significance(inputs.load_raw_score_cells(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent medium- and high-risk cells into connected regions."""
    return regions.hotspot_regions(inputs.grid(spark, data_dir))


def risk_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the grid into basins, each around a local risk maximum."""
    return regions.assign_risk_basins(inputs.load_raw_score_cells(spark, data_dir))


def response_sites(spark: SparkSession, data_dir: str, sites: int = 20) -> DataFrame:
    """Greedily select roadside-assistance sites, each covering the most remaining risk."""
    return regions.select_response_sites(inputs.grid(spark, data_dir), sites)


def accident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based accident clusters of arbitrary shape."""
    return clusters.accident_clusters(inputs.accidents(spark, data_dir))


def road_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute casualty totals and the time between accidents for each road."""
    return roads.road_stats(inputs.accidents(spark, data_dir))


def road_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-risk 500 m segments of each road."""
    return roads.road_black_spots(inputs.accidents(spark, data_dir))


def zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute casualty totals and accidents per 100,000 residents for each rating zone."""
    rating_zones = read_table(spark, data_dir, "rating_zones")
    return zones.zone_risk(inputs.accidents(spark, data_dir), rating_zones)
