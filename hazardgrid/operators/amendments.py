"""Apply amendments to party records and compute their effect on the grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.functions import measures, scoring
from hazardgrid.joins import materialize_lookup
from hazardgrid.schemas import CELL_KEYS, REQUIRED_FIELDS

UPSERT = "upsert"
DELETE = "delete"

_COMPARISON_COLUMNS = {
    "accidents": "total_accidents",
    "raw_score": "risk_score_raw",
    "risk_score": "risk_score",
    "level": "risk_level",
}


def is_applicable() -> Column:
    """Return whether an amendment is an upsert or a delete."""
    return F.col("change_kind").isin(UPSERT, DELETE)


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest upsert or delete per record, breaking ties by highest ``amendment_id``."""
    value_columns = [name for name in amendments.columns if name != "record_id"]
    latest = F.max_by(F.struct(*value_columns), F.struct("issued_at", "amendment_id"))
    return (
        amendments.filter(is_applicable())
        .groupBy("record_id")
        .agg(latest.alias("latest"))
        .select("record_id", "latest.*")
    )


def merge_amendments(records: DataFrame, amendments: DataFrame) -> DataFrame:
    """Apply the latest upserts and deletes, adding ``amendment_id`` (null for unamended records)."""
    columns = ["record_id", *REQUIRED_FIELDS, "amendment_id"]
    amended_ids = amendments.filter(is_applicable()).select("record_id").distinct()
    unchanged = records.join(materialize_lookup(amended_ids), "record_id", "left_anti")
    upserts = get_latest_amendments(amendments).filter(F.col("change_kind") == UPSERT)
    return unchanged.unionByName(
        upserts.select(columns), allowMissingColumns=True
    ).select(columns)


def adjust_totals(
    totals: DataFrame, removed: DataFrame, added: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update additive totals by subtracting ``removed`` and adding ``added``; drop empty groups."""
    measure_columns = added.drop(*keys).columns
    return (
        totals.select(added.columns)
        .unionByName(
            removed.withColumns({name: -F.col(name) for name in measure_columns})
        )
        .unionByName(added)
        .groupBy(*keys)
        .agg(*measures.sum_columns(*measure_columns))
        .filter(F.col("total_accidents") > 0)
    )


def compare_grids(old_grid: DataFrame, new_grid: DataFrame) -> DataFrame:
    """Return each cell of either grid with its ``old_`` and ``new_`` metrics and ``change`` type.

    A cell is ``rescaled`` when its score changed only because the highest-risk cell changed.
    """

    def select_with_prefix(grid: DataFrame, prefix: str) -> DataFrame:
        metric_columns = (
            F.col(source).alias(f"{prefix}_{name}")
            for name, source in _COMPARISON_COLUMNS.items()
        )
        return grid.select(*CELL_KEYS, *metric_columns)

    def has_changed(name: str) -> Column:
        return F.col(f"old_{name}") != F.col(f"new_{name}")

    change_type = (
        F.when(F.col("old_accidents") == 0, "added")
        .when(F.col("new_accidents") == 0, "removed")
        .when(has_changed("accidents") | has_changed("raw_score"), "changed")
        .when(has_changed("risk_score"), "rescaled")
        .otherwise("same")
    )
    metric_columns = [
        f"{prefix}_{name}" for name in _COMPARISON_COLUMNS for prefix in ("old", "new")
    ]
    return (
        select_with_prefix(old_grid, "old")
        .join(select_with_prefix(new_grid, "new"), CELL_KEYS, "full")
        .fillna(0)
        .fillna(scoring.NO_DATA)
        .select(*CELL_KEYS, *metric_columns, change_type.alias("change"))
    )
