"""Streaming jobs that track fleet vehicles.

A ping can arrive days late and must still be inserted into its track in order. GPS fixes are
therefore persisted in a table rather than in memory, and each batch reads only the days it affects.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazardgrid.functions import clock
from hazardgrid.joins import materialize_lookup
from hazardgrid.operators.cleaning import (
    assign_cells,
    clean_accidents,
    filter_bounds,
    filter_timestamped,
)
from hazardgrid.operators.fleet import VISIT_SCHEMA, find_risky_area_visits
from hazardgrid.operators.spacetime import (
    RECENT_ACCIDENT_SECONDS,
    find_vehicles_near_accidents,
)
from hazardgrid.operators.tracks import TRIP_GAP_SECONDS
from hazardgrid.runtime import materialize
from hazardgrid.schemas import DOUBLE, LONG, TIME, build_schema
from hazardgrid.streaming.base import StreamingJob
from hazardgrid.streaming.history import (
    HistoryTable,
    ChangelogHistoryTable,
    to_epoch_days,
    collect_epoch_days,
)
from hazardgrid.streaming.timing import is_late

_FIX_SCHEMA = build_schema(
    ping_id=LONG, vehicle_id=LONG, pinged_at=TIME, lat=DOUBLE, lng=DOUBLE
)
_ACCIDENT_SCHEMA = build_schema(
    record_id=LONG, occurred_at=TIME, lat=DOUBLE, lng=DOUBLE
)
_MATCH_SCHEMA = build_schema(
    ping_id=LONG,
    record_id=LONG,
    vehicle_id=LONG,
    seconds_after=LONG,
    distance_km=DOUBLE,
)
_SEGMENT_COLUMNS = ["vehicle_id", "start", "end"]
_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1


class RiskyAreaVisits(StreamingJob):
    """Maintains vehicle visits to risky cells. A late ping may split, extend or merge visits."""

    def __init__(self, pings: DataFrame, grid: DataFrame, folder: str) -> None:
        super().__init__(pings.sparkSession, folder)
        self._pings = filter_bounds(pings).select(*_FIX_SCHEMA.names)
        self._grid = grid
        self._fixes = HistoryTable(
            self.spark, f"{folder}/fixes", _FIX_SCHEMA, "pinged_at"
        )
        self._visits = ChangelogHistoryTable(
            self.spark, f"{folder}/visits", VISIT_SCHEMA, "entered_at", "last_seen_at"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"visits": self._pings.writeStream.foreachBatch(self._revise)}

    def table(self) -> DataFrame:
        return self._visits.rows().drop("last_ping_id")

    def _revise(self, pings: DataFrame, batch_id: int) -> None:
        """Recompute visits for the track segments that the new fixes can affect.

        A segment is the time range around a vehicle's new fixes on one day, expanded to fully cover
        every visit that overlaps it.
        """
        new_fixes = _store_new_fixes(self._fixes, pings, batch_id)
        gap = clock.interval_sql(TRIP_GAP_SECONDS)
        new_segments = (
            new_fixes.groupBy("vehicle_id", clock.to_date("pinged_at"))
            .agg(
                _build_track_sort_key(f"min(pinged_at) - {gap}", _LOWEST_ID).alias(
                    "start"
                ),
                _build_track_sort_key(f"max(pinged_at) + {gap}", _HIGHEST_ID).alias(
                    "end"
                ),
            )
            .select(*_SEGMENT_COLUMNS)
        )
        entry_key = _build_track_sort_key("entered_at", "first_ping_id")
        exit_key = _build_track_sort_key("last_seen_at", "last_ping_id")
        candidate_days = collect_epoch_days(
            new_fixes, "pinged_at", margin=TRIP_GAP_SECONDS
        )
        candidate_visits = self._visits.rows(candidate_days, before=batch_id)
        affected_visits = _join_overlapping_segments(
            candidate_visits,
            entry_key,
            exit_key,
            _explode_segments_by_day(new_segments),
        )
        segments = _explode_segments_by_day(
            _merge_segments(
                new_segments.union(
                    affected_visits.select("vehicle_id", entry_key, exit_key)
                )
            )
        )

        days = {day for (day,) in segments.select("day").distinct().collect()}
        ping_key = _build_track_sort_key("pinged_at", "ping_id")
        stale_visits = _join_overlapping_segments(
            self._visits.rows(days, before=batch_id), entry_key, entry_key, segments
        )
        fixes = _join_overlapping_segments(
            self._fixes.rows(days, before=batch_id + 1), ping_key, ping_key, segments
        )
        self._visits.replace(
            stale_visits,
            find_risky_area_visits(assign_cells(fixes), self._grid),
            batch_id,
        )


class VehiclesNearAccidents(StreamingJob):
    """Appends a match once a fix and a recent nearby accident have both arrived.

    They may arrive in either order, any time apart. Rows that missed the reporting deadline are
    excluded.
    """

    def __init__(self, pings: DataFrame, records: DataFrame, folder: str) -> None:
        super().__init__(pings.sparkSession, folder)
        fixes = filter_bounds(pings).filter(~is_late("pinged_at"))
        accidents = filter_timestamped(clean_accidents(records)).filter(
            ~is_late("occurred_at")
        )
        self._arrivals = fixes.select(*_FIX_SCHEMA.names).unionByName(
            accidents.select(*_ACCIDENT_SCHEMA.names), allowMissingColumns=True
        )
        self._fixes = HistoryTable(
            self.spark, f"{folder}/fixes", _FIX_SCHEMA, "pinged_at"
        )
        self._accidents = HistoryTable(
            self.spark, f"{folder}/accidents", _ACCIDENT_SCHEMA, "occurred_at"
        )
        self._matches = self._log("matches", _MATCH_SCHEMA)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"matches": self._arrivals.writeStream.foreachBatch(self._match)}

    def table(self) -> DataFrame:
        return self._matches.rows()

    def _match(self, events: DataFrame, batch_id: int) -> None:
        """Emit each fix-accident pair once, in the batch where the second of its rows arrives."""
        events = materialize(events)
        new_fixes = _store_new_fixes(
            self._fixes, events.filter("ping_id IS NOT NULL"), batch_id
        )
        new_accidents = events.filter("ping_id IS NULL").select(*_ACCIDENT_SCHEMA.names)
        self._accidents.append(new_accidents, batch_id)

        fix_days = collect_epoch_days(
            new_fixes, "pinged_at", margin=RECENT_ACCIDENT_SECONDS
        )
        accident_days = collect_epoch_days(
            new_accidents, "occurred_at", margin=RECENT_ACCIDENT_SECONDS
        )
        accidents = self._accidents.rows(fix_days, before=batch_id + 1)
        existing_fixes = self._fixes.rows(accident_days, before=batch_id)
        new_fix_matches = find_vehicles_near_accidents(new_fixes, accidents)
        existing_fix_matches = find_vehicles_near_accidents(
            existing_fixes, new_accidents
        )
        self._matches.append(new_fix_matches.union(existing_fix_matches), batch_id)


def _store_new_fixes(
    fix_history: HistoryTable, pings: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate pings within and across batches, then store and return the new ones."""
    new_fixes = materialize(
        fix_history.unseen(pings.select(*_FIX_SCHEMA.names), "ping_id", batch_id)
    )
    fix_history.append(new_fixes, batch_id, arranged=True)
    return new_fixes


def _explode_segments_by_day(segments: DataFrame) -> DataFrame:
    """Explode segments into a lookup table keyed by ``vehicle`` and each ``day`` they span."""
    day = F.explode(to_epoch_days("start.time", "end.time")).alias("day")
    return materialize_lookup(
        segments.withColumnRenamed("vehicle_id", "vehicle").select("*", day)
    )


def _join_overlapping_segments(
    df: DataFrame, start_key: Column, end_key: Column, segments: DataFrame
) -> DataFrame:
    """Return the rows that overlap a segment of the same vehicle, once per overlapping day."""
    join_condition = (
        "vehicle_id = vehicle AND own_day = day AND last >= start AND first <= end"
    )
    return (
        df.withColumns({"first": start_key, "last": end_key})
        .withColumn("own_day", F.explode(to_epoch_days("first.time", "last.time")))
        .join(segments, F.expr(join_condition), "left_semi")
        .select(df.columns)
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Merge a vehicle's segments that start on the same day or are at most a trip gap apart."""
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("start.time")
    prev_max_end = F.max("end.time").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.expr(
        f"count_if(start.time > ended_before + {clock.interval_sql(TRIP_GAP_SECONDS)})"
    )
    return (
        segments.groupBy("vehicle_id", clock.to_date("start.time"))
        .agg(*bounds)
        .withColumn("ended_before", prev_max_end)
        .withColumn("stretch", gap_count.over(vehicle_window))
        .groupBy("vehicle_id", "stretch")
        .agg(*bounds)
        .select(*_SEGMENT_COLUMNS)
    )


def _build_track_sort_key(timestamp: str, ping_id: str | int) -> Column:
    """Build the sort key for a vehicle's track: the timestamp, with ping ID as the tiebreaker."""
    return F.expr(f"struct({timestamp} AS time, bigint({ping_id}) AS ping_id)")
