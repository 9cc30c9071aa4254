"""Queries that publish the result tables and report on them."""

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.functions import measures
from hazardgrid.jobs import reconcile, refresh
from hazardgrid.operators import summaries
from hazardgrid.operators.documents import with_geojson
from hazardgrid.operators.grid import score_cells
from hazardgrid.plans import inputs
from hazardgrid.runtime import resolve_output_folder
from hazardgrid.schemas import CELL_KEYS
from hazardgrid.sources import results
from hazardgrid.sources.deliveries import Delivery, parse_delivery
from hazardgrid.sources.tables import read_table


def publish_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full refresh from the archived delivery and return all published rows."""
    out_dir = resolve_output_folder(spark, out_dir)
    refresh.publish(
        parse_delivery(read_table(spark, data_dir, "delivery_lines")), out_dir
    )
    return reconcile.read_published_rows(spark, out_dir)


def reload_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the records, reload the CSV tables and reconcile their totals with the grid.

    The ``missing`` row shows the result of reading a table that has not been published yet.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    records = inputs.records(spark, data_dir)
    refresh.publish(Delivery(records, records.count()), out_dir)
    tables = {
        "risk_grid": results.GRID_CSV.read(spark, out_dir),
        "city_stats": results.CITIES_CSV.read(spark, out_dir),
        "hourly_stats": results.HOURS_CSV.read(spark, out_dir),
        "top_causes": results.CAUSES_CSV.read(spark, out_dir),
        "missing": results.GRID_CSV.read(spark, f"{out_dir}/unpublished"),
    }
    return reconcile.reconcile_totals(tables, tables["risk_grid"])


def risk_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every cell from 0 to 100 and write the grid as Parquet and CSV."""
    return refresh.publish_grid(
        inputs.accidents(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def export_grid_geojson(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Write and return the scored cells as GeoJSON polygons for maps and GIS tools."""
    cells = with_geojson(inputs.grid(spark, data_dir, results_dir=results_dir))
    results.write_features(
        cells, f"{resolve_output_folder(spark, out_dir)}/risk_grid_geojson"
    )
    return cells.select(*CELL_KEYS, "feature")


def city_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the accident count, casualties and mean speed limit per city."""
    cities = summaries.city_stats(inputs.accidents(spark, data_dir))
    return results.CITIES_CSV.write(cities, resolve_output_folder(spark, out_dir))


def hourly_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return accident and casualty counts by hour of day."""
    hours = summaries.hourly_stats(inputs.accidents(spark, data_dir))
    return results.HOURS_CSV.write(hours, resolve_output_folder(spark, out_dir))


def cause_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and deaths by primary cause."""
    return summaries.compute_cause_stats(inputs.accidents(spark, data_dir))


def top_causes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the 30 most frequent primary causes."""
    causes = summaries.top_causes(cause_stats(spark, data_dir))
    return results.CAUSES_CSV.write(causes, resolve_output_folder(spark, out_dir))


def top_cities(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the ten cities with the most accidents."""
    return summaries.top_cities(_load_city_stats(spark, data_dir, results_dir))


def hotspots(
    spark: SparkSession, data_dir: str, top: int = 20, results_dir: str | None = None
) -> DataFrame:
    """Return the ``top`` highest-risk cells."""
    return summaries.hotspots(
        _load_grid_with_severity(spark, data_dir, results_dir), top
    )


def riskiest_cells(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the top ten cells, ranked by risk score."""
    return summaries.get_riskiest_cells(
        inputs.grid(spark, data_dir, results_dir=results_dir)
    )


def grid_summary(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the grid's cell count and its accident and casualty totals."""
    return summaries.summarise_grid(
        _load_grid_with_severity(spark, data_dir, results_dir)
    )


def risk_distribution(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the cell count per risk level, and the mean and maximum score."""
    return summaries.risk_distribution(
        inputs.grid(spark, data_dir, results_dir=results_dir)
    )


def overview(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return grid-wide summary statistics and the ten cities with the most accidents."""
    return summaries.overview(*_load_grid_and_cities(spark, data_dir, results_dir))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's input record count and its accident, casualty and cell totals."""
    raw_record_count = inputs.records(spark, data_dir).count()
    return summaries.compute_run_totals(inputs.grid(spark, data_dir), raw_record_count)


def run_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a run's totals and top 25 cities, and return the totals with its ten riskiest cells."""
    return refresh.report_run(
        inputs.records(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def _load_grid_with_severity(
    spark: SparkSession, data_dir: str, results_dir: str | None
) -> DataFrame:
    return inputs.grid(
        spark, data_dir, *measures.severity_counts(), results_dir=results_dir
    )


def _load_city_stats(
    spark: SparkSession, data_dir: str, results_dir: str | None
) -> DataFrame:
    if results_dir is not None:
        return results.CITIES_CSV.read(spark, results_dir)
    return summaries.city_stats(inputs.accidents(spark, data_dir))


def _load_grid_and_cities(
    spark: SparkSession, data_dir: str, results_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    if results_dir is not None:
        return results.read_grid(spark, results_dir), _load_city_stats(
            spark, data_dir, results_dir
        )
    accidents = inputs.accidents(spark, data_dir)
    cells, aggregates = summaries.cells_and_tally(
        accidents, ["city"], *measures.severity_counts()
    )
    return score_cells(cells), aggregates.cities()
