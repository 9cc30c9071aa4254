"""Full refresh job: builds and publishes the risk grid and three summary tables from raw records."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.functions import measures
from hazardgrid.operators import summaries
from hazardgrid.operators.cleaning import clean_accidents
from hazardgrid.operators.grid import risk_grid, score_cells
from hazardgrid.runtime import run_concurrently
from hazardgrid.schemas import CELL_KEYS
from hazardgrid.sources import deliveries, results

logger = logging.getLogger(__name__)

_CITIES_IN_REPORT = 25


@dataclass(frozen=True)
class RunTotals:
    """Input and output counts for a refresh run."""

    raw_records: int
    accidents: int
    deaths: int
    injuries: int
    cells: int


def refresh(
    spark: SparkSession,
    input_dir: str,
    results_dir: str,
    file_format: deliveries.DeliveryFormat = deliveries.POLICE_FORMAT,
    single_file: bool = False,
) -> RunTotals:
    """Read the CSV files in ``input_dir`` and ``publish`` the results.

    Raises:
        FileNotFoundError: if no file name matches. The published tables are left unchanged.
    """
    delivery = deliveries.read_delivery(spark, input_dir, file_format)
    return publish(delivery, results_dir, single_file)


def publish(
    delivery: deliveries.Delivery, results_dir: str, single_file: bool = False
) -> RunTotals:
    """Overwrite all five outputs in ``results_dir``, as one file each if ``single_file`` is set.

    All totals are aggregated in a single pass over the records, before any published table is
    modified. The run totals are written alongside the outputs.
    """
    cells, tally = summaries.cells_and_tally(
        clean_accidents(delivery.records),
        summaries.SUMMARY_KEYS,
        *measures.cell_profile()
    )
    grid = score_cells(cells)
    totals_df = summaries.compute_run_totals(grid, delivery.record_count)
    tables = (
        _grid_tables(grid)
        | _summary_tables(tally)
        | {results.RUN_TOTALS_CSV: totals_df}
    )
    write_tasks = _build_write_tasks(tables, results_dir, single_file)
    totals = RunTotals(
        *run_concurrently(grid.sparkSession, [totals_df.first, *write_tasks])[0]
    )
    logger.info("published %s to %s", totals, results_dir)
    return totals


def publish_tables(grid: DataFrame, tally: summaries.Tally, results_dir: str) -> None:
    """Overwrite all five outputs from a precomputed grid and tally."""
    tables = _grid_tables(grid) | _summary_tables(tally)
    run_concurrently(grid.sparkSession, _build_write_tasks(tables, results_dir))


def publish_grid(accidents: DataFrame, results_dir: str) -> DataFrame:
    """Build and return the risk grid, overwriting only its Parquet and CSV outputs."""
    grid = risk_grid(accidents)
    run_concurrently(
        grid.sparkSession, _build_write_tasks(_grid_tables(grid), results_dir)
    )
    return grid


def report_run(records: DataFrame, output_dir: str) -> DataFrame:
    """Write the run totals and top 25 cities, and return ``summaries.build_run_report``."""
    spark = records.sparkSession
    aggregate_cells = partial(
        summaries.cells_and_tally, clean_accidents(records), ["city"]
    )
    (cells, tally), raw_record_count = run_concurrently(
        spark, [aggregate_cells, records.count]
    )
    tables = {
        results.RUN_TOTALS_CSV: summaries.compute_run_totals(cells, raw_record_count),
        results.BUSIEST_CITIES_CSV: tally.cities().limit(_CITIES_IN_REPORT),
    }
    grid, totals_df, _ = run_concurrently(
        spark, [partial(score_cells, cells), *_build_write_tasks(tables, output_dir)]
    )
    return summaries.build_run_report(grid, totals_df)


def log_top_rankings(grid: DataFrame, cities: DataFrame) -> None:
    """Log the highest-risk cells and the cities with the most accidents, for run monitoring."""
    rankings = {
        "riskiest cells": summaries.get_riskiest_cells(grid),
        "busiest cities": summaries.top_cities(cities, _CITIES_IN_REPORT),
    }
    for title, ranking_df in rankings.items():
        logger.info("%s:\n%s", title, ranking_df.toPandas().to_string(index=False))


def _grid_tables(grid: DataFrame) -> dict[results.OutputTable, DataFrame]:
    return dict.fromkeys(
        [results.GRID_PARQUET, results.GRID_CSV], grid.sortWithinPartitions(*CELL_KEYS)
    )


def _summary_tables(tally: summaries.Tally) -> dict[results.OutputTable, DataFrame]:
    return {
        results.CITIES_CSV: tally.cities(),
        results.HOURS_CSV: tally.hours(),
        results.CAUSES_CSV: summaries.top_causes(tally.causes()),
    }


def _build_write_tasks(
    tables: Mapping[results.OutputTable, DataFrame],
    output_dir: str,
    single_file: bool = False,
) -> list[Callable[[], DataFrame]]:
    return [
        partial(output.write, df, output_dir, single_file)
        for output, df in tables.items()
    ]
