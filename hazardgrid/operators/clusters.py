"""Duplicate detection and clustering on exact accident positions, regardless of cell boundaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import clock, geo
from hazardgrid.joins import broadcast_if_small, join_large, materialize_lookup
from hazardgrid.operators.cleaning import filter_timestamped
from hazardgrid.operators.linkage import Linkage
from hazardgrid.runtime import materialize, materialize_with_metrics

_NEIGHBOUR_POSITION = geo.position("neighbour_")

# A site groups all accidents at one position and is identified by their minimum record id.
_SITE_COLUMNS = ["event_id", *geo.ROW_POSITION, "accidents"]

# Columns that must match for two reports to count as duplicates.
REPORT_MATCH_COLUMNS = ("vehicle_type", "party_age")


def find_duplicate_reports(
    accidents: DataFrame, radius_km: float = 0.1, max_gap_seconds: int = 300
) -> DataFrame:
    """Return likely duplicate reports of the same accident, with their duplicate group.

    Reports are linked if they are close in space and time and match on vehicle type and party age.
    Each group is a connected component of these links, identified by its minimum record id.
    """
    return group_reports(filter_timestamped(accidents), radius_km, max_gap_seconds)


def group_reports(
    accidents: DataFrame, radius_km: float = 0.1, max_gap_seconds: int = 300
) -> DataFrame:
    """Group duplicates as in ``find_duplicate_reports``, given a non-null ``occurred_at``."""
    linkage = Linkage(radius_km, max_gap_seconds, same=REPORT_MATCH_COLUMNS)
    with_epoch_seconds = accidents.withColumn(
        "second", clock.epoch_second("occurred_at")
    )
    reports = materialize(
        with_epoch_seconds.selectExpr(
            "record_id AS event_id", "second", *geo.ROW_POSITION, *linkage.same
        )
    )
    bins = linkage.group_bins(reports, first_second="min(second)")
    bins, metrics = materialize_with_metrics(
        bins.filter("is_linked OR events > 1"), bins="count(*)"
    )
    groups = bins.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.sum("events").alias("group_size"),
        clock.from_epoch_second("min(first_second)").alias("first_occurred_at"),
    )
    bin_groups = bins.select("bin", "component").join(
        materialize_lookup(groups), "component"
    )
    return (
        reports.withColumn("bin", linkage.bin())
        .join(broadcast_if_small(bin_groups, metrics["bins"]), "bin")
        .selectExpr(
            "event_id AS record_id", "group_id", "group_size", "first_occurred_at"
        )
    )


def accident_clusters(
    accidents: DataFrame, radius_km: float = 0.05, min_accidents: int = 4
) -> DataFrame:
    """Run exact DBSCAN and return each accident's ``role``, cluster id and cluster size.

    An accident is ``core`` if at least ``min_accidents`` (including itself) are within
    ``radius_km``, ``border`` if a core accident is within that radius, and otherwise ``noise``.
    The cluster id is the minimum core record id. A border accident adjacent to several clusters is
    assigned to the one with the lowest id.
    """
    linkage = Linkage(radius_km)
    reports = accidents.select("record_id", *geo.ROW_POSITION)
    sites = materialize(
        reports.groupBy(*geo.ROW_POSITION).agg(
            F.min("record_id").alias("event_id"), F.count("*").alias("accidents")
        )
    )
    non_core_sites, metrics = materialize_with_metrics(
        _find_non_core_sites(sites, linkage, min_accidents), sites="count(*)"
    )
    non_core_ids = broadcast_if_small(
        non_core_sites.select("event_id"), metrics["sites"]
    )

    core_sites = sites.join(non_core_ids, "event_id", "left_anti")
    bins = materialize(linkage.group_bins(core_sites, accidents="sum(accidents)"))
    cluster_ids = materialize_lookup(
        bins.groupBy("component").agg(F.min("id").alias("cluster_id"))
    )
    core_bins = bins.join(cluster_ids, "component").select(
        "bin", "cluster_id", "accidents"
    )

    border_clusters = (
        non_core_sites.selectExpr("event_id", "inline(neighbours)")
        .filter("neighbour_id != event_id")
        .join(non_core_ids.toDF("neighbour_id"), "neighbour_id", "left_anti")
        .withColumn("bin", linkage.bin(_NEIGHBOUR_POSITION))
        .join(core_bins, "bin")
        .groupBy("event_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    non_core_labels = materialize(
        non_core_sites.select(*_SITE_COLUMNS).join(border_clusters, "event_id", "left")
    )

    members = core_bins.unionByName(non_core_labels, allowMissingColumns=True)
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.sum("accidents").alias("cluster_size")
    )
    roles = non_core_labels.selectExpr(
        *geo.ROW_POSITION,
        "if(cluster_id IS NULL, 'noise', 'border') AS role",
        "cluster_id AS border_of",
    )
    return (
        reports.join(
            broadcast_if_small(roles, metrics["sites"]), list(geo.ROW_POSITION), "left"
        )
        .withColumn("bin", linkage.bin())
        .join(core_bins, "bin", "left")
        .withColumn("cluster_id", F.expr("if(role IS NULL, cluster_id, border_of)"))
        .join(materialize_lookup(cluster_sizes), "cluster_id", "left")
        .selectExpr(
            "record_id", "coalesce(role, 'core') AS role", "cluster_id", "cluster_size"
        )
    )


def _find_non_core_sites(
    sites: DataFrame, linkage: Linkage, min_accidents: int
) -> DataFrame:
    """Return the non-core sites, each with its ``neighbours`` (including itself).

    Sites in a bin with at least ``min_accidents`` are always core, so only sparse bins need a
    neighbour search. These bins contain few sites, which bounds the join fan-out per site.
    """
    tiling = geo.Tiling(linkage.reach_km, width=3)
    binned_sites = sites.withColumn("bin", linkage.bin())
    sparse_sites = _filter_small_groups(binned_sites, "bin", "accidents", min_accidents)
    neighbours = sites.select(tiling.tile(), *_SITE_COLUMNS).toDF(
        "tile", "neighbour_id", *_NEIGHBOUR_POSITION, "neighbour_accidents"
    )
    return (
        join_large(
            neighbours, tiling.probes(sparse_sites.select(*_SITE_COLUMNS)), ["tile"]
        )
        .filter(geo.within_km(geo.ROW_POSITION, _NEIGHBOUR_POSITION, linkage.reach_km))
        .transform(
            _filter_small_groups, "event_id", "neighbour_accidents", min_accidents
        )
        .groupBy(*_SITE_COLUMNS)
        .agg(
            F.collect_list(F.struct("neighbour_id", *_NEIGHBOUR_POSITION)).alias(
                "neighbours"
            )
        )
    )


def _filter_small_groups(
    rows: DataFrame, key: str, weight: str, limit: int
) -> DataFrame:
    """Keep the rows of groups whose total weight is below ``limit``. Weights must be at least 1.

    Any ``limit`` rows are enough to rule out a group. Spark drops the rest before the shuffle, so
    a skewed key never sends all its rows to one task.
    """
    group_window = Window.partitionBy(key)
    return (
        rows.withColumn("_number", F.row_number().over(group_window.orderBy(weight)))
        .filter(f"_number <= {limit}")
        .withColumn("_weight", F.sum(weight).over(group_window))
        .filter(f"_weight < {limit}")
        .drop("_number", "_weight")
    )
