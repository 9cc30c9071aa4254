"""Find connected components of similar members in groups of any size, without listing all pairs.

Each group is compared in tiles of bounded size. Within a tile, pairs that are already connected are
skipped, and only edges that merge components are emitted. A large group of near-duplicates
therefore costs one comparison per member. The result is still exact: if a group exceeds one tile,
every member left outside its largest component is then compared with all the others.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.joins import (
    broadcast_if_small,
    join_large,
    join_summary,
    materialize_lookup,
)
from hazardgrid.operators.components import connected_components
from hazardgrid.runtime import materialize, materialize_with_metrics

# Takes a tile's payloads and returns a predicate comparing one member with an array of others.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

# Takes members and known components, and returns smaller groups that keep similar pairs together.
Regrouper = Callable[[DataFrame, DataFrame], DataFrame]

# Size of the group bitmap in longs. It is fixed so it can be broadcast for any number of groups.
_BITMAP_WORDS = 500_000


def connect_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    compare: Comparer,
    components: DataFrame | None = None,
    regroup: Regrouper | None = None,
) -> DataFrame:
    """Return the ``component`` of each ``node`` similar to another member of any of its groups.

    ``members`` has long columns ``group`` and ``node``, plus ``load``: the fraction of a tile the
    node occupies, at most 1. An optional ``rank`` is lowest for the nodes most likely to be similar
    to the others. ``payloads`` maps each ``node`` to the ``payload`` to compare.

    To extend existing ``components``, also give ``members`` a nullable ``component`` column. Groups
    already contained in a single component are skipped, regardless of size.

    The cost is quadratic in the number of outliers (members outside a group's largest component),
    so groups with more than one tile of outliers are passed to ``regroup`` first.
    """
    unresolved, max_buckets = _get_unresolved_members(members)
    tiles = _tiles_for_small_groups(unresolved)
    large_groups = unresolved.filter("parts > 1")
    if max_buckets <= 1:
        return _merge_components(_links(tiles, payloads, compare), components)
    components = _merge_components(
        _links(
            tiles.union(_tiles_for_representatives(large_groups)), payloads, compare
        ),
        components,
    )

    relabelled = large_groups.select("group", "node", "load").join(
        components, "node", "left"
    )
    unresolved, max_buckets = _get_unresolved_members(relabelled)
    if max_buckets == 0:
        return components
    unresolved, max_outlier_buckets = _with_outlier_buckets(unresolved)
    if regroup is not None and max_outlier_buckets > 1:
        subgroups = regroup(unresolved.filter("stray_parts > 1"), components)
        components = connect_within_groups(subgroups, payloads, compare, components)
        unresolved = unresolved.filter("stray_parts = 1")
    return _merge_components(
        _links(_tiles_for_outliers(unresolved), payloads, compare), components
    )


def connect_approximately(
    members: DataFrame,
    payloads: DataFrame,
    compare: Comparer,
    components: DataFrame | None = None,
) -> DataFrame:
    """Like ``connect_within_groups``, but connect groups larger than a tile without comparisons.

    Similar members still share a component, and no member is assigned to more than one tile.
    """
    unresolved, max_buckets = _get_unresolved_members(members)
    edges = _links(_tiles_for_small_groups(unresolved), payloads, compare)
    if max_buckets > 1:
        large_groups = unresolved.filter("parts > 1").select(
            "group", _component_label()
        )
        hubs = materialize_lookup(
            large_groups.groupBy("group").agg(F.min("label").alias("hub"))
        )
        edges = edges.union(
            large_groups.join(hubs, "group").select("label", "hub").distinct()
        )
    return _merge_components(edges, components)


def filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Keep the members of hashed groups that span multiple components, with a few false positives.

    The input is scanned twice so that members of the remaining groups are shuffled only once.
    """
    word_index = F.expr(f"pmod(shiftright(group, 6), {_BITMAP_WORDS}) AS word")
    bit_mask = "shiftleft(1L, int(group & 63))"
    bitmap = materialize_lookup(
        members.select("group", _component_label())
        .groupBy("group")
        .agg(F.expr("min(label) != max(label) AS is_mixed"))
        .filter("is_mixed")
        .groupBy(word_index)
        .agg(F.expr(f"bit_or({bit_mask}) AS bits"))
    )
    if bitmap.isEmpty():
        return members.limit(0)
    candidates = (
        members.select("*", word_index)
        .join(bitmap, "word")
        .filter(f"(bits & {bit_mask}) != 0")
    )
    return materialize(candidates.select(members.columns))


def _merge_components(edges: DataFrame, components: DataFrame | None) -> DataFrame:
    return connected_components(
        edges if components is None else edges.union(components)
    )


def _get_unresolved_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return members of unconnected groups with their bucket count (``parts``), and its maximum."""
    if "component" not in members.columns:
        members = members.withColumn("component", F.lit(None).cast("long"))
    is_connected = "count(*) = 1 OR count(component) = count(*) AND min(component) = max(component)"
    groups = (
        members.groupBy("group")
        .agg(
            F.expr(is_connected).alias("is_connected"),
            F.ceil(F.sum("load")).alias("parts"),
        )
        .filter("NOT is_connected")
        .select("group", "parts")
    )
    unresolved, metrics = materialize_with_metrics(
        join_summary(members, groups.hint("merge"), ["group"]),
        parts="coalesce(max(parts), 0)",
    )
    return unresolved, metrics["parts"]


def _component_label() -> Column:
    return F.coalesce("component", "node").alias("label")


def _hash_bucket(parts: str) -> Column:
    return F.pmod(F.xxhash64("node"), parts)


def _collect_buckets(members: DataFrame, bucket: Column, *extra_cols: str) -> DataFrame:
    """Return one row per group and bucket, with its members in the sorted array ``seats``."""
    sorted_members = F.sort_array(F.collect_list(F.struct("node", _component_label())))
    # The previous join may leave rows partitioned by group, putting a large group in a single task.
    repartitioned = members.withColumn("part", bucket).repartition("group", "part")
    return repartitioned.groupBy("group", "part", *extra_cols).agg(
        sorted_members.alias("seats")
    )


def _tiles_for_small_groups(members: DataFrame) -> DataFrame:
    return _collect_buckets(members.filter("parts = 1"), F.lit(0)).select("seats")


def _tiles_for_representatives(members: DataFrame) -> DataFrame:
    """Build tiles from one representative per component of each group.

    The representative of a group's largest component is included in all of that group's tiles.
    """
    representative_expr = (
        "min_by(node, struct(rank, node))" if "rank" in members.columns else "min(node)"
    )
    representatives = materialize(
        members.groupBy("group", _component_label().alias("component")).agg(
            F.expr(representative_expr).alias("node"),
            F.max("load").alias("load"),
            F.count("*").alias("size"),
        )
    )
    groups = representatives.groupBy("group").agg(
        F.expr(
            "min_by(struct(node, component AS label), struct(-size, node)) AS anchor"
        ),
        F.expr("ceil(sum(load)) AS parts"),
    )
    buckets = _collect_buckets(
        representatives.join(materialize_lookup(groups), "group"),
        _hash_bucket("parts"),
        "anchor",
    )
    return buckets.selectExpr("array_union(array(anchor), seats) AS seats")


def _with_outlier_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Add each group's ``largest`` component and bucket counts.

    ``settled_parts`` counts the buckets for the largest component, and ``stray_parts`` those for
    the outliers (the members outside it). Also returns the maximum ``stray_parts``.
    """
    groups, metrics = materialize_with_metrics(
        members.groupBy("group", _component_label())
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.expr("max_by(label, load) AS largest"),
            F.expr("ceil(max(load)) AS settled_parts"),
            F.expr("greatest(ceil(sum(load) - max(load)), 1) AS stray_parts"),
        ),
        groups="count(*)",
        most="max(stray_parts)",
    )
    return (
        members.join(broadcast_if_small(groups, metrics["groups"]), "group"),
        metrics["most"],
    )


def _tiles_for_outliers(members: DataFrame) -> DataFrame:
    """Build tiles that pair each outlier with every other member of its group.

    Outliers go in a group's first buckets and the other members in the later ones. Each bucket then
    forms a tile with every outlier bucket whose index is no greater than its own.
    """
    inlier_bucket = F.col("stray_parts") + _hash_bucket("settled_parts")
    bucket = F.when(_component_label() == F.col("largest"), inlier_bucket).otherwise(
        _hash_bucket("stray_parts")
    )
    buckets = _collect_buckets(members, bucket, "stray_parts")
    partner_buckets = buckets.selectExpr(
        "group", "part AS partner", "seats AS stray_seats"
    )
    partner = F.expr("explode(sequence(0, least(part, stray_parts - 1))) AS partner")
    bucket_pairs = join_large(
        buckets.select("group", "seats", partner), partner_buckets, ["group", "partner"]
    )
    return bucket_pairs.selectExpr("array_union(stray_seats, seats) AS seats")


def _links(tiles: DataFrame, payloads: DataFrame, compare: Comparer) -> DataFrame:
    """Deduplicate tiles and return ``(src, dst)`` edges spanning the similar members of each."""
    tile_members = (
        tiles.select("seats")
        .distinct()
        .withColumn("tile", F.xxhash64("seats"))
        .select("tile", F.posexplode("seats").alias("seat", "member"))
        .select("tile", "seat", "member.*")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _iter_complete_tiles(batches):
            labels, payload = batch["label"].to_numpy(), batch["payload"]
            edges = [
                edge
                for start, end in pairwise(offsets)
                for edge in _iter_spanning_edges(
                    labels[start:end], compare(payload[start:end])
                )
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
            )

    return (
        payloads.join(materialize_lookup(tile_members), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "seat")
        .select("tile", "label", "payload")
        .mapInArrow(find_edges, "src long, dst long")
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches with the offsets of their complete tiles. Input must be sorted by ``tile``."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        tile_ids = batch["tile"].to_numpy()
        offsets = [0, *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1).tolist()]
        yield batch, offsets
        remainder = batch[offsets[-1] :]
    if remainder is not None and len(remainder):
        yield remainder, [0, len(remainder)]


def _iter_spanning_edges(
    labels: np.ndarray, are_similar: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield edges between component labels that form a spanning forest of the similarity graph."""
    labels = labels.copy()
    for member in range(len(labels) - 1):
        candidates = member + 1 + np.flatnonzero(labels[member + 1 :] != labels[member])
        if len(candidates) == 0:
            return
        for label in set(labels[candidates[are_similar(member, candidates)]].tolist()):
            yield labels[member], label
            labels[labels == label] = labels[member]
