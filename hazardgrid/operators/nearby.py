"""Spatiotemporal aggregation of nearby events without joining every search to every event.

Events are grouped into boxes. If a well-populated box is fully contained in the search circle, its
contribution is read from its running totals over time. Only dense boxes on the circle's boundary
are subdivided. Events in the remaining boxes are compared pairwise, with no further shuffle. A
search in a dense area therefore costs about O(sqrt(n)) for n events within the radius.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import clock, geo, measures
from hazardgrid.joins import (
    broadcast_if_small,
    join_salted,
    join_summary,
    materialize_lookup,
)
from hazardgrid.runtime import materialize, materialize_with_metrics

SEARCH_POSITION = geo.position("watch_")

# Comparing this many events pairwise costs about as much as probing one more box.
EVENTS_PER_LEAF = 512

# A box is split into this many rows and as many columns.
_BRANCHING_FACTOR = 4

# Running totals use this many time buckets, so no task sorts the whole timeline of a dense box.
_TIME_BUCKETS = 1_024

# Candidate box sizes, smallest first: (width in search radii, duration in periods).
_BOX_SIZES = ((3, 1), (6, 1), (12, 2), (24, 4))

# Comparing this many pairs costs about as much as shuffling one more copy of a row.
_PAIRS_PER_COPY = 64

_SEARCH_COLUMNS = ["search_id", *SEARCH_POSITION, "at"]


def choose_box_size(
    events: DataFrame, radius_km: float, period_seconds: int, periods: int
) -> tuple[int, int]:
    """Choose the tile width and period for a self-join of events spanning ``periods`` periods.

    Rows near a box boundary are replicated to the adjacent box, so larger boxes mean fewer copies
    but more candidate pairs. Pick the largest size that adds few pairs per event. Only per-tile
    counts are shuffled, and the number of tiles is bounded by the area.
    """
    tiles = F.array(*(geo.Tiling(radius_km, width).tile() for width, _ in _BOX_SIZES))
    tile_occupancy = dict(
        events.select(F.posexplode(tiles).alias("size", "tile"))
        .groupBy("size", "tile")
        .count()
        .groupBy("size")
        .agg(F.expr("sum(pow(count, 2)) / sum(count)"))
        .collect()
    )
    pairs = {
        size: occupancy * _BOX_SIZES[size][1] / periods
        for size, occupancy in tile_occupancy.items()
    }
    eligible_sizes = [
        size for size in pairs if pairs[size] - pairs[0] <= _PAIRS_PER_COPY
    ]
    width, duration = _BOX_SIZES[max(eligible_sizes, default=0)]
    return width, duration * period_seconds


def aggregate_nearby_events(
    searches: DataFrame,
    events: DataFrame,
    radius_km: float,
    period_seconds: int,
    sums: Sequence[str],
    details: Sequence[str] = (),
    same: Sequence[str] = (),
    tile_width: int = 3,
) -> DataFrame:
    """Return the totals of ``sums`` and the latest event's ``details`` for each search with matches.

    A search has a ``search_id``, ``watch_lat``, ``watch_lng`` and a time ``at``. An event has
    ``lat`` and ``lng``, and is active over the half-open interval ``[enters, leaves)``. ``leaves``
    must be non-decreasing in ``recency``, and the first column of ``sums`` must be positive. The
    ``same`` columns are additional equi-join keys between searches and events.
    ``searches`` is read twice.

    Boxes are ``tile_width`` search radii wide and span ``period_seconds``. For dense events, the
    best period is about as long as an event stays active. Neither parameter changes the result.
    """
    tiling = geo.Tiling(radius_km, tile_width)
    first_period, last_period, search_period = (
        clock.period_index(name, period_seconds) for name in ("enters", "leaves", "at")
    )
    events = materialize(
        events.filter("enters < leaves")
        .withColumn("period", F.explode(F.sequence(first_period, last_period)))
        .withColumn("box", F.xxhash64(tiling.tile(), "period", *same))
        .select(
            *dict.fromkeys(
                [
                    "box",
                    *geo.ROW_POSITION,
                    "enters",
                    "leaves",
                    "recency",
                    *sums,
                    *details,
                ]
            )
        )
    )
    probe_key = F.xxhash64("tile", search_period, *same).alias("box")
    probes = tiling.probes(searches, SEARCH_POSITION).select(
        *_SEARCH_COLUMNS, probe_key
    )
    # Only dense boxes need their bounds, so all other boxes are just counted.
    dense_boxes = _compute_bounding_boxes(events).filter("is_crowded").select("box")
    dense_boxes, metrics = materialize_with_metrics(dense_boxes, boxes="count(*)")

    partials = []
    if metrics["boxes"]:
        dense_boxes = broadcast_if_small(dense_boxes, metrics["boxes"])
        matched_probes, box_events = _split_dense_boxes(
            probes, events.join(dense_boxes, "box", "left_semi"), radius_km
        )
        summed_probes = matched_probes.filter("is_summed").select(probes.columns)
        partials.append(
            _lookup_window_totals(
                summed_probes,
                _filter_probed_events(summed_probes, box_events),
                period_seconds,
                sums,
                details,
            )
        )
        leaf_probes = matched_probes.filter("NOT is_summed AND NOT is_crowded")
        probes, events = (
            root_df.join(dense_boxes, "box", "left_anti").unionByName(
                leaf_df.select(root_df.columns)
            )
            for root_df, leaf_df in (
                (probes, leaf_probes),
                (events, box_events.filter("NOT is_crowded")),
            )
        )
    partials.append(
        join_salted(probes, events, "box")
        .filter("enters <= at AND at < leaves")
        .filter(geo.within_km(geo.ROW_POSITION, SEARCH_POSITION, radius_km))
    )
    return (
        _union_by_name(
            [df.select(*_SEARCH_COLUMNS, "recency", *sums, *details) for df in partials]
        )
        .groupBy(*_SEARCH_COLUMNS)
        .agg(
            *measures.sum_columns(*sums),
            *(F.max_by(name, "recency").alias(name) for name in details),
        )
    )


def _compute_bounding_boxes(events: DataFrame) -> DataFrame:
    """Compute the event count and minimum bounding rectangle of each ``box``.

    A split replaces one probe with about ``_BRANCHING_FACTOR`` probes, so a box counts as dense
    (``is_crowded``) only if it has more events than that many leaves can hold.
    """
    return events.groupBy("box").agg(
        F.count("*").alias("box_size"),
        (F.count("*") > EVENTS_PER_LEAF * _BRANCHING_FACTOR).alias("is_crowded"),
        F.min("lat").alias("south"),
        F.max("lat").alias("north"),
        F.min("lng").alias("west"),
        F.max("lng").alias("east"),
    )


def _filter_probed_events(probes: DataFrame, events: DataFrame) -> DataFrame:
    """Keep only the events in boxes that have at least one probe."""
    return events.join(
        materialize_lookup(probes.select("box").distinct()), "box", "left_semi"
    )


def _split_dense_boxes(
    probes: DataFrame, events: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Subdivide dense boxes, returning the probe-box and event-box pairs from all levels.

    Splitting stops when no circle boundary crosses a dense box. It always terminates: each split
    separates a box's outermost events, and a single-point box is never partially covered.
    """

    def bucket_index_sql(coordinate: str, low: str, high: str) -> str:
        fraction = f"coalesce(try_divide({coordinate} - {low}, {high} - {low}), 0)"
        return f"int(least(floor({fraction} * {_BRANCHING_FACTOR}), {_BRANCHING_FACTOR - 1}))"

    child_index = F.expr(
        f"{bucket_index_sql('lat', 'south', 'north')} * {_BRANCHING_FACTOR} + {bucket_index_sql('lng', 'west', 'east')}"
    )
    all_child_indices = F.explode(F.sequence(F.lit(0), F.lit(_BRANCHING_FACTOR**2 - 1)))
    is_contained, may_intersect = _box_overlap_predicates(radius_km)
    is_summed = is_contained & (F.col("box_size") > EVENTS_PER_LEAF)
    needs_split = "is_crowded AND NOT is_summed"
    probes_by_level, events_by_level = [], []
    while True:
        events = materialize(events)
        boxes = materialize_lookup(_compute_bounding_boxes(events))
        candidates = probes.join(boxes, "box").filter(may_intersect)
        matched_probes, metrics = materialize_with_metrics(
            candidates.select(
                *_SEARCH_COLUMNS, "box", "is_crowded", is_summed.alias("is_summed")
            ),
            splits=f"count_if({needs_split})",
        )
        probes_by_level.append(matched_probes)
        events_by_level.append(events.join(boxes, "box"))
        if not metrics["splits"]:
            return _union_by_name(probes_by_level), _union_by_name(events_by_level)
        events_to_split = _filter_probed_events(
            matched_probes.filter(needs_split), events_by_level[-1]
        )
        events = events_to_split.withColumn(
            "box", F.xxhash64("box", child_index)
        ).select(events.columns)
        probes = (
            matched_probes.filter(needs_split)
            .withColumn("child", all_child_indices)
            .select(*_SEARCH_COLUMNS, F.xxhash64("box", "child").alias("box"))
        )


def _box_overlap_predicates(radius_km: float) -> tuple[Column, Column]:
    """Return predicates for whether the search circle contains a box and whether they may intersect."""
    farthest_lng = "if(abs(west - watch_lng) > abs(east - watch_lng), west, east)"
    south, north = (geo.Position(edge, farthest_lng) for edge in ("south", "north"))
    inner_radius_km = radius_km * (1 - 1e-9)
    is_contained = geo.within_km(
        south, SEARCH_POSITION, inner_radius_km
    ) & geo.within_km(north, SEARCH_POSITION, inner_radius_km)
    may_intersect = geo.may_be_within_km(
        "greatest(south - watch_lat, watch_lat - north, 0)",
        "greatest(west - watch_lng, watch_lng - east, 0)",
        "greatest(abs(south), abs(north), abs(watch_lat))",
        radius_km * (1 + 1e-9),
    )
    when_single_point = F.when(
        F.expr("south = north AND west = east"),
        geo.within_km(south, SEARCH_POSITION, radius_km),
    )
    return when_single_point.otherwise(is_contained), when_single_point.otherwise(
        may_intersect
    )


def _lookup_window_totals(
    probes: DataFrame,
    events: DataFrame,
    period_seconds: int,
    sums: Sequence[str],
    details: Sequence[str],
) -> DataFrame:
    """Join each probe to the totals of its box's active events, dropping probes that have none.

    The latest event to have started is the last to expire, so it is active whenever any event is.
    """
    probe_times = probes.selectExpr("box", "at", "true AS is_asked")
    deltas = events.selectExpr("*", "explode(array(1, -1)) AS sign").selectExpr(
        "box",
        "if(sign > 0, enters, leaves) AS at",
        f"struct({', '.join(['recency', *details])}) AS latest",
        *(f"sign * {name} AS {name}" for name in sums),
    )
    totals = {"latest": F.max("latest"), **{name: F.sum(name) for name in sums}}
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    timeline = materialize(
        deltas.unionByName(probe_times, allowMissingColumns=True)
        .groupBy("box", "at")
        .agg(*agg_exprs, F.max("is_asked").alias("is_asked"))
        .withColumn(
            "stretch", clock.period_index("at", max(1, period_seconds // _TIME_BUCKETS))
        )
    )
    box_window = Window.partitionBy("box").orderBy("stretch")
    preceding_window = box_window.rowsBetween(Window.unboundedPreceding, -1)
    # The offset from preceding time buckets has a null time, so it sorts first in its bucket.
    bucket_offsets = (
        timeline.groupBy("box", "stretch")
        .agg(*agg_exprs)
        .withColumns(
            {name: total.over(preceding_window) for name, total in totals.items()}
        )
    )
    running_window = Window.partitionBy("box", "stretch").orderBy(
        F.asc_nulls_first("at")
    )
    active_totals = (
        timeline.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(
            {name: total.over(running_window) for name, total in totals.items()}
        )
        .filter(f"is_asked AND {sums[0]} > 0")
        .select("box", "at", *sums, "latest.*")
    )
    return join_summary(probes, active_totals.hint("merge"), ["box", "at"])


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
