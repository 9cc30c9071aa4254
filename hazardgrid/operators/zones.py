"""Point-in-polygon joins against rating zones, using the even-odd rule on planar coordinates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.config import SERVICE_AREA, BoundingBox
from hazardgrid.functions import double, measures
from hazardgrid.joins import materialize_lookup, spread
from hazardgrid.runtime import create_small_table
from hazardgrid.schemas import LONG, build_schema

_TILE_DEGREES = double(0.01)
_ZONE_TOTAL_COLUMNS = ["accidents", "deaths", "injuries", "risk_score_raw"]

# Ray-casting predicate: true if the edge intersects a ray cast east from the row's position.
_CROSSES_RAY_SQL = """
    edge.south.lat <= lat AND lat < edge.north.lat
    AND lng < edge.south.lng + (edge.north.lng - edge.south.lng)
        * try_divide(lat - edge.south.lat, edge.north.lat - edge.south.lat)"""


def with_zones(
    df: DataFrame, zones: DataFrame, area: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Add ``zone_ids``, the zones that contain each row. All rows must lie inside ``area``.

    Rows are joined to a tile index. Most tiles are fully contained in their zones and need no
    further test. For a tile on a zone boundary, the index stores the few candidate edges in its
    latitude band, and containment is tested by casting a ray east and counting the crossings.
    """
    contains_sql = f"zone.edges IS NULL OR size(filter(zone.edges, edge -> {_CROSSES_RAY_SQL})) % 2 = 1"
    zone_ids = F.expr(f"filter(zones, zone -> {contains_sql}).zone_id")
    return (
        df.selectExpr(
            "*", f"{_tile_number('lat')} AS band", f"{_tile_number('lng')} AS tile"
        )
        .join(
            materialize_lookup(_build_tile_index(zones, area), size="sum(size)"),
            ["band", "tile"],
            "left",
        )
        .withColumn("zone_ids", F.coalesce(zone_ids, F.array()))
        .drop("band", "tile", "zones", "size")
    )


def zone_risk(accidents: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's casualty totals, raw score and accidents per 100,000 residents.

    An accident counts in every zone that contains it. Accidents outside all zones are aggregated
    into one row with a null ``zone_id``.
    """
    zone_totals = (
        with_zones(accidents.select("lat", "lng", "deaths", "injuries"), zones)
        .withColumn("zone_id", F.explode_outer("zone_ids"))
        .groupBy("zone_id")
        .agg(*measures.casualty_totals(), measures.total_raw_score())
    )
    null_zone = create_small_table(
        zones.sparkSession, [(None,)], build_schema(zone_id=LONG)
    )
    population = F.expr("max(if(population > 0, population, NULL))")
    return (
        zone_totals.unionByName(zones.drop("boundary"), allowMissingColumns=True)
        .unionByName(null_zone, allowMissingColumns=True)
        .groupBy("zone_id")
        .agg(
            F.max("zone_name").alias("zone_name"),
            *measures.sum_columns(*_ZONE_TOTAL_COLUMNS),
            (measures.sum_or_zero("accidents") * 1e5 / population).alias(
                "accidents_per_100k"
            ),
        )
    )


def _extract_polygon_edges(zones: DataFrame) -> DataFrame:
    """Explode each zone's boundary into one row per ``edge``, oriented south to north."""
    is_finite_sql = (
        "abs(corner.lat) < double('inf') AND abs(corner.lng) < double('inf')"
    )
    endpoints_sql = "corner, ring[(number + 1) % size(ring)]"
    edge_sql = (
        f"struct(least({endpoints_sql}) AS south, greatest({endpoints_sql}) AS north)"
    )
    return (
        zones.selectExpr(
            "zone_id", f"filter(boundary, corner -> {is_finite_sql}) AS ring"
        )
        .filter("size(ring) >= 3")
        .selectExpr(
            "zone_id",
            f"explode(transform(ring, (corner, number) -> {edge_sql})) AS edge",
        )
    )


def _build_tile_index(zones: DataFrame, area: BoundingBox) -> DataFrame:
    """Map each tile in ``area`` to its ``zones``; ``edges`` is null if a zone fully covers it."""
    bands_sql = _tile_range("edge.south.lat", "edge.north.lat", area.south, area.north)
    # Rays are cast east, so assign each edge to the tiles it crosses and its zone's tiles west of it.
    tiles_sql = _tile_range("zone_west", "east", area.west, area.east)
    on_boundary_sql = f"bool_or({_tile_number('west')} <= tile)"
    mid_lat_sql = f"(band + 0.5D) * {_TILE_DEGREES}"
    return (
        _extract_polygon_edges(spread(zones, "zone_id"))
        .selectExpr(
            "*",
            "least(edge.south.lng, edge.north.lng) AS west",
            "greatest(edge.south.lng, edge.north.lng) AS east",
            f"explode({bands_sql}) AS band",
        )
        .withColumn(
            "zone_west", F.min("west").over(Window.partitionBy("zone_id", "band"))
        )
        .selectExpr("*", f"explode({tiles_sql}) AS tile")
        .groupBy("zone_id", "band", "tile")
        .agg(
            F.expr(f"if({on_boundary_sql}, collect_list(edge), NULL) AS edges"),
            *measures.conditional_counts(
                crossings=f"edge.south.lat <= {mid_lat_sql} AND {mid_lat_sql} < edge.north.lat"
            ),
        )
        .filter("edges IS NOT NULL OR crossings % 2 = 1")
        .groupBy("band", "tile")
        .agg(
            F.expr("collect_list(struct(zone_id, edges)) AS zones"),
            F.expr("count(*) + coalesce(sum(array_size(edges)), 0) AS size"),
        )
    )


def _tile_number(coordinate: str) -> str:
    return f"floor({coordinate} / {_TILE_DEGREES})"


def _tile_range(start: str, end: str, lower_bound: float, upper_bound: float) -> str:
    """Build SQL for tile numbers from ``start`` to ``end``, clipped to the bounds (null if empty)."""
    first_tile = _tile_number(f"greatest({start}, {double(lower_bound)})")
    last_tile = _tile_number(f"least({end}, {double(upper_bound)})")
    return f"if({first_tile} <= {last_tile}, sequence({first_tile}, {last_tile}), NULL)"
