"""Infer the home base of each fleet vehicle from its trip start locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.config import DEFAULT_RADIUS_KM
from hazardgrid.functions import clock, geo
from hazardgrid.operators.cell_index import CellIndex
from hazardgrid.operators.nearby import SEARCH_POSITION, aggregate_nearby_events
from hazardgrid.operators.proximity import location_risk
from hazardgrid.operators.tracks import with_previous_fix
from hazardgrid.runtime import materialize


def vehicle_bases(
    fixes: DataFrame, index: CellIndex, radius_km: float = 0.2, min_trips: int = 3
) -> DataFrame:
    """Return each vehicle's ``trips`` count, base location and the risk around that base.

    The base is the trip start with the most starts by the same vehicle within ``radius_km``
    (``base_trips``), with ties broken by earliest start. If that count is below ``min_trips``, the
    position and risk are null. Dense areas are counted per box to avoid pairwise comparisons.
    """
    trip_starts = materialize(
        with_previous_fix(fixes)
        .filter("NOT continues_trip")
        .groupBy("vehicle_id", *geo.ROW_POSITION)
        .agg(F.count("*").alias("trips"), F.min("pinged_at").alias("first_at"))
    )
    # The search is purely spatial, so give all trip starts the same dummy time window.
    window_start = clock.from_epoch_second("0")
    window_end = clock.from_epoch_second("1")
    searches = trip_starts.withColumnsRenamed(
        dict(zip(geo.ROW_POSITION, SEARCH_POSITION))
    ).withColumns(
        {"search_id": F.struct("vehicle_id", "trips", "first_at"), "at": window_start}
    )
    events = trip_starts.withColumns(
        {"enters": window_start, "leaves": window_end, "recency": F.lit(0)}
    )
    nearby_counts = aggregate_nearby_events(
        searches, events, radius_km, 2, ["trips"], same=["vehicle_id"]
    )

    best_start = F.min(
        F.struct(
            (-F.col("trips")).alias("lack"),
            "search_id.first_at",
            "trips",
            *SEARCH_POSITION
        )
    )
    has_base = F.col("base_trips") >= min_trips
    vehicles = materialize(
        nearby_counts.groupBy(F.col("search_id.vehicle_id").alias("point_id"))
        .agg(F.sum("search_id.trips").alias("trips"), best_start.alias("base"))
        .withColumns(
            {"base_trips": F.col("base.trips"), "radius_km": F.lit(DEFAULT_RADIUS_KM)}
        )
        .withColumns(
            {
                name: F.when(has_base, F.col("base")[field])
                for name, field in zip(geo.ROW_POSITION, SEARCH_POSITION)
            }
        )
        .drop("base")
    )
    return location_risk(vehicles, index).selectExpr(
        "point_id AS vehicle_id",
        "trips",
        "base_trips",
        "lat AS base_lat",
        "lng AS base_lng",
        "risk_score",
        "if(lat IS NULL, NULL, risk_level) AS risk_level",
    )
