"""Additive aggregates that feed all published tables and support retracting accidents.

A cell's sample cause and active months are not additive, but its counts per cause and month are.
The ledger therefore has one row per (cell, month, cause) and one per (city, hour, cause).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.functions import measures
from hazardgrid.operators.cleaning import clean_accidents
from hazardgrid.operators.grid import score_cells
from hazardgrid.operators.summaries import SUMMARY_KEYS, Tally
from hazardgrid.schemas import CELL_KEYS, RISK_GRID

LEDGER_KEYS = [*CELL_KEYS, "month", *SUMMARY_KEYS]


def build_ledger(raw_records: DataFrame) -> DataFrame:
    """Clean raw accident records and aggregate them into ledger rows."""
    return (
        clean_accidents(raw_records)
        .groupingSets(
            [[*CELL_KEYS, "month", "cause"], list(SUMMARY_KEYS)], *LEDGER_KEYS
        )
        .agg(
            *measures.casualty_totals("total_"),
            *measures.severity_counts(),
            *measures.daypart_counts(),
            *measures.condition_counts(),
            *measures.speed_limit_partials(),
        )
    )


def ledger_to_grid(ledger: DataFrame) -> DataFrame:
    """Roll up the ledger into the published risk grid, with its full schema."""
    count_cols = [
        name for name in ledger.drop(*LEDGER_KEYS).columns if name in RISK_GRID.names
    ]
    profile_aggs = (
        measures.sample_cause(),
        measures.merge_avg_speed_limit(),
        measures.active_months(),
    )
    cells = (
        ledger.dropna(subset=CELL_KEYS)
        .groupBy(*CELL_KEYS)
        .agg(*measures.sum_columns(*count_cols), *profile_aggs)
    )
    return score_cells(cells).select(*RISK_GRID.names)


def ledger_to_tally(ledger: DataFrame) -> Tally:
    """Extract the aggregates for the city, hour and cause summary tables."""
    return Tally(ledger.filter(F.col("grid_lat").isNull()))
