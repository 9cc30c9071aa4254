"""Single-linkage clustering of events without enumerating all pairs in dense regions.

Space and time are divided into *bins* small enough that all events in a bin are mutually linked,
so only links between neighbouring bins need checking. Comparing one representative event (witness)
per bin, or the bins' bounding boxes, resolves nearly all pairs. Unresolved pairs that are not
already transitively connected are split into smaller boxes and compared again. The result is exact.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.functions import double, geo
from hazardgrid.joins import broadcast_if_small, join_large, materialize_lookup
from hazardgrid.operators.components import connected_components, relabel
from hazardgrid.runtime import materialize, materialize_with_metrics

# Each split halves a box along every axis. At this depth, a box holds only a few distinct
# positions at double precision.
_MAX_SPLITS = 32


@dataclass(frozen=True)
class Linkage:
    """Link events that match on the ``same`` columns and are within the distance and time limits.

    Events need a unique long ``event_id``, ``lat``, ``lng``, the ``same`` columns and, if
    ``reach_seconds`` is set, an integer ``second``. Matching is null-safe. Events in two boxes are
    compared pairwise only once that takes at most ``max_comparisons``.
    """

    reach_km: float
    reach_seconds: int | None = None
    same: Sequence[str] = ()
    max_comparisons: int = 4096

    def bin(self, position: geo.Position = geo.ROW_POSITION) -> Column:
        """Return the bin key for an event."""
        return self._box_key(0, position)

    def group_bins(self, events: DataFrame, **aggregates: str) -> DataFrame:
        """Return one row per non-empty ``bin``, labelled with its connected ``component``.

        Each row also has the bin's event count (``events``), its minimum event ``id``, whether it
        ``is_linked`` to another bin, and the named SQL ``aggregates``.
        """
        extra_aggs = [
            F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
        ]
        bins = materialize(
            events.groupBy(self.bin().alias("box")).agg(*self._outline(), *extra_aggs)
        )
        pairs = materialize(self._compare(self._neighbouring(bins)))
        initial_components = connected_components(pairs.filter("linked"), near=["lat"])

        unresolved = pairs.filter("NOT linked")
        for endpoint in ("src", "dst"):
            unresolved = relabel(unresolved, endpoint, initial_components)
        merged_components = connected_components(
            self._settle(unresolved.filter("src != dst"), events)
        )

        return (
            bins.join(initial_components.toDF("id", "witnessed"), "id", "left")
            .withColumn("node", F.coalesce("witnessed", "id"))
            .join(merged_components, "node", "left")
            .selectExpr(
                "box AS bin",
                "coalesce(component, node) AS component",
                "coalesce(component, witnessed) IS NOT NULL AS is_linked",
                "events",
                "id",
                *aggregates,
            )
        )

    @property
    def _axes(self) -> list[str]:
        return (
            [*geo.ROW_POSITION]
            if self.reach_seconds is None
            else [*geo.ROW_POSITION, "second"]
        )

    def _box_key(
        self, splits: int, position: geo.Position = geo.ROW_POSITION
    ) -> Column:
        # Size bins so that their diagonal is within reach_km at any latitude.
        bin_degrees = double(0.9999 * self.reach_km / geo.KM_PER_DEGREE / math.sqrt(2))
        bin_coords = {
            "lat": f"{position.lat} / {bin_degrees}",
            "lng": f"{position.lng} / {bin_degrees}",
        }
        if self.reach_seconds is not None:
            bin_coords["second"] = f"second / {self.reach_seconds + 1}"
        index_exprs = [
            f"floor({coord} * {2**splits}) AS {axis}"
            for axis, coord in bin_coords.items()
        ]
        return F.expr(f"struct({', '.join([*index_exprs, *self.same])})")

    def _outline(self) -> list[Column]:
        """Return aggregates for a box's event count, bounds and representative event."""
        aggregates = ["min(event_id) AS id", "count(*) AS events"]
        for axis in self._axes:
            aggregates += [
                f"min({axis}) AS low_{axis}",
                f"max({axis}) AS high_{axis}",
                f"min_by({axis}, event_id) AS witness_{axis}",
            ]
        return [F.expr(aggregate) for aggregate in aggregates]

    def _neighbouring(self, bins: DataFrame) -> DataFrame:
        """Self-join bins by tile into ``a_``/``b_`` pairs. The number of bins per tile is bounded."""
        # On every axis, the lower bounds of linked bins differ by less than the link threshold plus
        # one bin width. Bins with a time axis are sparse, so their tiles and periods can be wide.
        corner_km = self.reach_km * (1 + 1 / math.sqrt(2))
        if self.reach_seconds is None:
            tiling = geo.Tiling(corner_km)
            a_periods = "array(0L)"
            b_period = "0L"
        else:
            margin = 2 * self.reach_seconds
            period_seconds = 32 * (self.reach_seconds + 1)
            first, last = (
                f"floor((a_low_second {sign} {margin}) / {period_seconds})"
                for sign in "-+"
            )
            tiling = geo.Tiling(corner_km, width=12)
            a_periods = f"sequence({first}, {last})"
            b_period = f"floor(b_low_second / {period_seconds})"
        a_match_cols, b_match_cols = (
            [f"{side}_box.{name}" for name in self.same] for side in "ab"
        )
        probes = (
            tiling.probes(_prefix_columns(bins, "a"), geo.position("a_low_"))
            .selectExpr("*", f"explode({a_periods}) AS period")
            .withColumn("key", F.xxhash64("tile", "period", *a_match_cols))
        )
        join_key = F.xxhash64(
            tiling.tile(geo.position("b_low_")), F.expr(b_period), *b_match_cols
        )
        conditions = [
            "a_id < b_id",
            *(f"{a} <=> {b}" for a, b in zip(a_match_cols, b_match_cols)),
        ]
        return (
            join_large(
                probes, _prefix_columns(bins, "b").withColumn("key", join_key), ["key"]
            )
            .filter(" AND ".join(conditions))
            .withColumnsRenamed({"a_id": "src", "b_id": "dst"})
        )

    def _compare(self, pairs: DataFrame) -> DataFrame:
        """Keep box pairs that are ``linked`` by their representative events or still unresolved."""
        max_gaps = [*geo.reach_in_degrees(self.reach_km), self.reach_seconds]
        for axis, max_gap in zip(self._axes, max_gaps):
            pairs = pairs.filter(f"{_axis_gap_sql(axis)} <= {double(max_gap)}")
        max_abs_lat = "greatest(a_high_lat, b_high_lat, -a_low_lat, -b_low_lat)"
        representatives = geo.position("a_witness_"), geo.position("b_witness_")
        is_linked = geo.within_km(*representatives, self.reach_km)
        if self.reach_seconds is not None:
            is_linked &= F.expr(
                f"abs(a_witness_second - b_witness_second) <= {self.reach_seconds}"
            )
        return (
            pairs.filter(
                geo.may_be_within_km(
                    _axis_gap_sql("lat"),
                    _axis_gap_sql("lng"),
                    max_abs_lat,
                    self.reach_km,
                )
            )
            .withColumn("linked", is_linked)
            .selectExpr(
                "src",
                "dst",
                "linked",
                "a_low_lat AS lat",
                "if(linked, NULL, a_box) AS a_whole",
                "if(linked, NULL, b_box) AS b_whole",
                f"{self._most_positions('a')} * {self._most_positions('b')} AS comparisons",
            )
            .filter("comparisons > 1 OR linked")
        )

    def _most_positions(self, side: str) -> str:
        is_single_point = " AND ".join(
            f"{side}_low_{axis} = {side}_high_{axis}" for axis in self._axes
        )
        return f"if({is_single_point}, 1D, {side}_events)"

    def _settle(self, pairs: DataFrame, events: DataFrame) -> DataFrame:
        """Subdivide unresolved bin pairs and return (``src``, ``dst``) edges for the linked ones."""
        edge_cols = ["src", "dst"]
        edges = pairs.select(*edge_cols).limit(0)
        for splits in itertools.count():
            pairs, metrics = materialize_with_metrics(
                pairs, pairs="count(*)", most="max(comparisons)"
            )
            if not metrics["pairs"]:
                return edges
            is_last = metrics["most"] <= self.max_comparisons or splits == _MAX_SPLITS
            child_key = F.struct(*self._axes) if is_last else self._box_key(splits + 1)

            parent_boxes = pairs.selectExpr("explode(array(a_whole, b_whole)) AS whole")
            events = materialize(
                events.withColumn("whole", self._box_key(splits)).join(
                    broadcast_if_small(parent_boxes, 2 * metrics["pairs"]),
                    "whole",
                    "left_semi",
                )
            )
            child_boxes = materialize_lookup(
                events.groupBy("whole", child_key.alias("box")).agg(*self._outline())
            )
            for side in "ab":
                pairs = pairs.join(_prefix_columns(child_boxes, side), f"{side}_whole")
            if is_last:
                return edges.union(self._compare(pairs).select(*edge_cols).distinct())

            pairs = materialize(self._compare(pairs))
            new_edges = materialize_lookup(
                pairs.filter("linked").select(*edge_cols).distinct()
            )
            edges = edges.union(new_edges)
            pairs = pairs.filter("NOT linked").join(new_edges, edge_cols, "left_anti")


def _prefix_columns(boxes: DataFrame, prefix: str) -> DataFrame:
    return boxes.toDF(*(f"{prefix}_{name}" for name in boxes.columns))


def _axis_gap_sql(axis: str) -> str:
    return f"greatest(a_low_{axis} - b_high_{axis}, b_low_{axis} - a_high_{axis}, 0)"
