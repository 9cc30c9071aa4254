"""Risk exposure metrics for fleet vehicles.

A GPS *fix* is a deduplicated ping inside the service area. A vehicle's fixes are ordered by device
event time, then by ping id, regardless of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.config import DAYPARTS, STANDARD_THRESHOLDS
from hazardgrid.functions import clock, double, geo, measures
from hazardgrid.operators.cleaning import assign_cells, filter_bounds
from hazardgrid.operators.grid import with_cell_values
from hazardgrid.operators.ranking import with_rank_stats
from hazardgrid.operators.tracks import Measure, summarise_runs, with_previous_fix
from hazardgrid.runtime import materialize, materialize_with_metrics
from hazardgrid.schemas import CELL_KEYS, DOUBLE, LONG, TIME, build_schema

VISIT_SCHEMA = build_schema(
    vehicle_id=LONG,
    first_ping_id=LONG,
    entered_at=TIME,
    last_ping_id=LONG,
    last_seen_at=TIME,
    fixes=LONG,
    max_risk_score=DOUBLE,
)


def extract_gps_fixes(pings: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Filter pings to the service area, deduplicate them and assign each to a grid cell.

    The track operators deduplicate while sorting, so ``keep_copies`` can skip that step here to
    save a shuffle.
    """
    in_bounds = filter_bounds(pings)
    return assign_cells(
        in_bounds if keep_copies else in_bounds.dropDuplicates(["ping_id"])
    )


def fleet_trips(
    fixes: DataFrame, grid: DataFrame, max_speed_kmh: float = 200
) -> DataFrame:
    """Aggregate fixes into one row per trip, with its distance and risk exposure.

    Each leg uses the risk score of its starting cell. Legs with zero duration or a speed above
    ``max_speed_kmh`` are treated as GPS errors and excluded from the distance and time totals.
    """
    speed = f"try_divide(leg_km * {clock.HOUR}, leg_seconds)"
    legs = (
        with_previous_fix(_with_risk_score(fixes, grid), "lat", "lng", "risk_score")
        .withColumn(
            "leg_km", geo.distance_km(geo.position("previous_"), geo.ROW_POSITION)
        )
        .withColumn(
            "leg_seconds", clock.seconds_between("previous_pinged_at", "pinged_at")
        )
        .withColumn(
            "is_leg", F.expr(f"continues_trip AND {speed} <= {double(max_speed_kmh)}")
        )
    )
    is_risky_leg = f"is_leg AND {_is_risky('previous_risk_score')}"
    return summarise_runs(
        legs,
        starts="NOT continues_trip",
        measures={
            "started_at": Measure("min", "pinged_at"),
            "ended_at": Measure("max", "pinged_at"),
            "fixes": Measure("sum", "1"),
            "max_risk_score": Measure("max", "risk_score"),
            "distance_km": Measure("sum", "if(is_leg, leg_km, 0)"),
            "risk_km": Measure(
                "sum", "if(is_leg, leg_km * previous_risk_score / 100, 0)"
            ),
            "risky_seconds": Measure("sum", f"if({is_risky_leg}, leg_seconds, 0)"),
        },
    )


def find_risky_area_visits(fixes: DataFrame, grid: DataFrame) -> DataFrame:
    """Return one row per run of consecutive fixes in medium- or high-risk cells within a trip."""
    visits = summarise_runs(
        with_previous_fix(_with_risk_score(fixes, grid), "risk_score").filter(
            _is_risky("risk_score")
        ),
        starts=f"NOT (continues_trip AND {_is_risky('previous_risk_score')})",
        measures={
            "entry": Measure("min", "struct(pinged_at, ping_id)"),
            "exit": Measure("max", "struct(pinged_at, ping_id)"),
            "fixes": Measure("sum", "1"),
            "max_risk_score": Measure("max", "risk_score"),
        },
    )
    return visits.selectExpr(
        "vehicle_id",
        "entry.ping_id AS first_ping_id",
        "entry.pinged_at AS entered_at",
        "exit.ping_id AS last_ping_id",
        "exit.pinged_at AS last_seen_at",
        "fixes",
        "max_risk_score",
    )


def vehicle_scorecard(fixes: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute driving metrics per vehicle, ranked per fleet by rate of speeding in risky cells."""
    first_hour, last_hour = DAYPARTS["night"]
    is_speeding = "speed_kmh > avg_speed_limit AND speed_kmh < double('inf')"
    behaviour_counts = measures.conditional_counts(
        night_fixes=f"hour(pinged_at) BETWEEN {first_hour} AND {last_hour}",
        risky_fixes=_is_risky("risk_score"),
        speeding_fixes=is_speeding,
        risky_speeding_fixes=f"{_is_risky('risk_score')} AND {is_speeding}",
    )
    vehicles = materialize(
        with_cell_values(fixes, grid, "risk_score", "avg_speed_limit")
        .groupBy("fleet_id", "vehicle_id")
        .agg(F.count("*").alias("fixes"), *behaviour_counts)
    )
    with_ratio = vehicles.withColumn("ratio", F.expr("risky_speeding_fixes / fixes"))
    ranked = with_rank_stats(
        with_ratio, "ratio", F.expr("floor(ratio * 4096)"), by=["fleet_id"]
    )
    return ranked.selectExpr(*vehicles.columns, "rows_above + 1 AS fleet_rank")


def exposure_adjusted_risk(fixes: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute each cell's raw score per vehicle pass, relative to the rate over all visited cells."""
    same_cell = "grid_lat = previous_grid_lat AND grid_lng = previous_grid_lng"
    traffic = (
        with_previous_fix(fixes, *CELL_KEYS)
        .filter(f"NOT (continues_trip AND {same_cell})")
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("passes"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
    )
    exposure, metrics = materialize_with_metrics(
        traffic.join(
            cells.select(*CELL_KEYS, "risk_score_raw"), CELL_KEYS, "full"
        ).fillna(0),
        usual="try_divide(sum(if(passes > 0, risk_score_raw, 0)), sum(passes))",
    )
    score_per_pass = F.try_divide("risk_score_raw", "passes")
    return exposure.withColumn(
        "relative_risk", F.try_divide(score_per_pass, F.lit(metrics["usual"]))
    )


def estimate_cell_speeds(
    fixes: DataFrame, grid: DataFrame, max_speed_kmh: float = 200
) -> DataFrame:
    """Estimate the p50 and p85 speed of moving vehicles per cell, with at most 0.1% rank error."""
    speed = F.col("speed_kmh")
    cells = (
        fixes.filter((speed > 0) & (speed <= max_speed_kmh))
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("moving_fixes"),
            *measures.approx_quantiles(
                speed, {"p50_speed": 0.5, "p85_speed": 0.85}, accuracy=1000
            ),
        )
    )
    return with_cell_values(cells, grid, "avg_speed_limit", "risk_score").select(
        *CELL_KEYS,
        "moving_fixes",
        "avg_speed_limit",
        "risk_score",
        "p50_speed",
        "p85_speed",
    )


def _with_risk_score(fixes: DataFrame, grid: DataFrame) -> DataFrame:
    return with_cell_values(fixes, grid, "risk_score").fillna(0.0, ["risk_score"])


def _is_risky(score_col: str) -> str:
    return f"{score_col} >= {double(STANDARD_THRESHOLDS.medium)}"
