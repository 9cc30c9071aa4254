"""Spatiotemporal proximity joins between events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.functions import clock, geo, measures
from hazardgrid.functions.clock import interval_sql
from hazardgrid.joins import join_large, join_salted
from hazardgrid.operators.cleaning import filter_timestamped
from hazardgrid.operators.nearby import (
    SEARCH_POSITION,
    choose_box_size,
    aggregate_nearby_events,
)
from hazardgrid.runtime import materialize_with_metrics

# How long an accident may continue to block or endanger the road.
RECENT_ACCIDENT_SECONDS = 1800

_EPSILON_SECONDS = 1e-6
_COUNT_COLUMNS = ["accidents", "deaths", "injuries"]


def join_watches(
    events: DataFrame,
    time: str,
    watches: DataFrame,
    tiling: geo.Tiling,
    period_seconds: int,
) -> DataFrame:
    """Join each event to the watches within the tiling's radius that are active at its ``time``.

    Events have ``lat`` and ``lng``. Watches have ``watch_lat`` and ``watch_lng``, and are active
    from ``since`` to ``until`` inclusive. The join key combines tile and period, which distributes
    a busy junction across time buckets, and any remaining hot keys are salted. ``events`` should be
    stored or materialised. ``watches`` are replicated to every key they overlap, so they should be
    the smaller side.
    """
    periods = F.sequence(
        *(clock.period_index(bound, period_seconds) for bound in ("since", "until"))
    )
    # A single long key sorts fastest. Hash collisions only add pairs that the filters below remove.
    probes = (
        tiling.probes(watches, SEARCH_POSITION)
        .withColumn("period", F.explode(periods))
        .withColumn("key", F.xxhash64("tile", "period"))
    )
    join_key = F.xxhash64(tiling.tile(), clock.period_index(time, period_seconds))
    return (
        join_salted(events.withColumn("key", join_key), probes, "key")
        .filter(f"{time} >= since AND {time} <= until")
        .filter(geo.within_km(geo.ROW_POSITION, SEARCH_POSITION, tiling.reach_km))
        .drop("key", "tile", "period", "since", "until")
    )


def secondary_accidents(
    accidents: DataFrame,
    radius_km: float = 0.5,
    min_gap_seconds: int = 301,
    max_gap_seconds: int = clock.HOUR,
) -> DataFrame:
    """Find accidents that occurred shortly after others nearby, each with its latest predecessor.

    The minimum gap stops duplicate reports of an accident from counting as secondary accidents. In
    dense areas, predecessors are aggregated per box rather than counted individually.
    """
    min_period_seconds = 2 * max_gap_seconds
    reports, metrics = materialize_with_metrics(
        filter_timestamped(accidents)
        .select("record_id", "occurred_at", *geo.ROW_POSITION)
        .withColumn("second", clock.epoch_second("occurred_at")),
        first_id="min(record_id)",
        last_id="max(record_id)",
        first_second="min(second)",
        last_second="max(second)",
        periods=f"approx_count_distinct(floor(second / {min_period_seconds}))",
    )
    tile_width, period_seconds = choose_box_size(
        reports, radius_km, min_period_seconds, metrics.pop("periods")
    )
    predecessors = reports.select(
        *geo.ROW_POSITION,
        F.expr("1L AS predecessors"),
        F.expr("record_id AS primary_record_id"),
        F.expr(f"occurred_at + {interval_sql(min_gap_seconds)} AS enters"),
        F.expr(
            f"occurred_at + {interval_sql(max_gap_seconds + _EPSILON_SECONDS)} AS leaves"
        ),
        _recency_sort_key(**{name: metrics[name] or 0 for name in metrics}).alias(
            "recency"
        ),
    )
    matches = aggregate_nearby_events(
        reports.drop("second").toDF("search_id", "at", *SEARCH_POSITION),
        predecessors,
        radius_km,
        period_seconds,
        sums=["predecessors"],
        details=["primary_record_id", "enters", *geo.ROW_POSITION],
        tile_width=tile_width,
    )
    primary_position = geo.position("primary_")
    primary_time = f"(enters - {interval_sql(min_gap_seconds)})"
    return matches.withColumnsRenamed(
        dict(zip(geo.ROW_POSITION, primary_position))
    ).select(
        F.col("search_id").alias("record_id"),
        "predecessors",
        "primary_record_id",
        (clock.epoch_second("at") - clock.epoch_second(primary_time)).alias(
            "gap_seconds"
        ),
        geo.distance_km(SEARCH_POSITION, primary_position).alias("distance_km"),
    )


def recent_accidents_near_points(
    points: DataFrame,
    accidents: DataFrame,
    radius_km: float = 0.2,
    lookback_days: int = 30,
) -> DataFrame:
    """Aggregate nearby accidents from the last ``lookback_days``, as known at each valid request.

    An accident counts from the time it is received until it falls outside the lookback window. In
    dense areas, accidents are aggregated per box rather than counted individually.
    """
    lookback_seconds = lookback_days * clock.DAY
    requests = points.filter(geo.is_valid_position()).select(
        "point_id", "asked_at", *geo.ROW_POSITION
    )
    valid_from = F.expr(
        f"greatest(occurred_at + {interval_sql(_EPSILON_SECONDS)}, received_at) AS enters"
    )
    events = (
        filter_timestamped(accidents)
        .groupBy(*geo.ROW_POSITION, "occurred_at", valid_from)
        .agg(
            *measures.casualty_totals(),
            F.expr(
                f"occurred_at + {interval_sql(lookback_seconds + _EPSILON_SECONDS)} AS leaves"
            ),
            F.expr("occurred_at AS recency"),
        )
    )
    searches = requests.toDF("search_id", "at", *SEARCH_POSITION)
    matches = aggregate_nearby_events(
        searches, events, radius_km, lookback_seconds, _COUNT_COLUMNS, ["occurred_at"]
    )
    matches = matches.selectExpr(
        "search_id AS point_id", *_COUNT_COLUMNS, "occurred_at AS last_occurred_at"
    )
    return join_large(
        requests.select("point_id"), matches, ["point_id"], "left"
    ).fillna(0, _COUNT_COLUMNS)


def find_vehicles_near_accidents(
    fixes: DataFrame,
    accidents: DataFrame,
    radius_km: float = 0.5,
    within_seconds: int = RECENT_ACCIDENT_SECONDS,
) -> DataFrame:
    """Return one row per GPS fix and nearby timestamped accident that occurred shortly before it."""
    watches = accidents.selectExpr(
        "record_id",
        "occurred_at",
        "lat AS watch_lat",
        "lng AS watch_lng",
        "occurred_at AS since",
        f"occurred_at + {interval_sql(within_seconds)} AS until",
    )
    return (
        fixes.select("ping_id", "vehicle_id", "pinged_at", *geo.ROW_POSITION)
        .transform(
            join_watches,
            "pinged_at",
            watches,
            geo.Tiling(radius_km, 4),
            4 * within_seconds,
        )
        .withColumn("seconds_after", F.expr("bigint(pinged_at - occurred_at)"))
        .withColumn("distance_km", geo.distance_km(geo.ROW_POSITION, SEARCH_POSITION))
        .select("ping_id", "record_id", "vehicle_id", "seconds_after", "distance_km")
    )


def _recency_sort_key(
    first_id: int, last_id: int, first_second: int, last_second: int
) -> Column:
    """Build a numeric key that is highest for the latest predecessor, breaking ties by lowest id.

    Taking the maximum of a struct instead would force Spark to sort all the pairs.
    """
    id_span = last_id - first_id + 1
    time_span = last_second - first_second + 1
    sql_type = "BIGINT" if id_span * time_span < 2**63 else "DECIMAL(38, 0)"
    return F.expr(f"""
        CAST(second - ({first_second}) AS {sql_type}) * {id_span}
        + ({last_id} - CAST(primary_record_id AS {sql_type}))""")
