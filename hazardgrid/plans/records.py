"""Queries that ingest, validate and correct the raw records."""

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.jobs import quarantine
from hazardgrid.jobs.corrections import RecordStore
from hazardgrid.operators import clusters, drift, parties, quality, repairs
from hazardgrid.operators.amendments import compare_grids
from hazardgrid.operators.cell_index import CellIndex
from hazardgrid.operators.cleaning import is_first_party
from hazardgrid.operators.proximity import find_changed_responses
from hazardgrid.plans import inputs
from hazardgrid.runtime import resolve_output_folder
from hazardgrid.sources.deliveries import parse_delivery
from hazardgrid.sources.results import read_grid
from hazardgrid.sources.tables import read_table


def read_party_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived delivery into one table of party records, with all columns as strings."""
    return parse_delivery(read_table(spark, data_dir, "delivery_lines")).records


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, malformed lines and valid accidents of each delivered file."""
    return quality.delivery_audit(read_table(spark, data_dir, "delivery_lines"))


def quarantine_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid records separately, and return the invalid ones with a reason."""
    out_dir = resolve_output_folder(spark, out_dir)
    invalid_records = quarantine.quarantine_records(
        inputs.records(spark, data_dir), out_dir
    )
    first_party = is_first_party().alias("first_party")
    return invalid_records.select("record_id", "source_file", "reason", first_party)


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, implausible and valid values per source file and numeric field."""
    return quality.profile_field_quality(inputs.records(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field data drift between each source file's accidents and all earlier ones."""
    return drift.delivery_drift(inputs.accidents(spark, data_dir))


def repeated_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate accidents and measure how much they inflate their cell's totals."""
    return quality.find_duplicate_accidents(inputs.records(spark, data_dir))


def same_accident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate accident reports that differ slightly in time and position."""
    return clusters.find_duplicate_reports(inputs.accidents(spark, data_dir))


def assemble_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct accident-level records from party records."""
    return parties.assemble_accidents(inputs.records(spark, data_dir))


def recover_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the positions of accidents dropped for invalid coordinates."""
    return repairs.recover_coordinates(inputs.records(spark, data_dir))


def infer_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a city from neighbouring accidents for those excluded from the city table."""
    return repairs.infer_cities(inputs.accidents(spark, data_dir))


def corrected_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-cell changes after deduplicating reports and recovering coordinates."""
    return repairs.corrected_risk_grid(inputs.records(spark, data_dir))


def merge_amendments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the amendments into the record store in ``out_dir`` and return the merged table."""
    return _build_amended_store(spark, data_dir, out_dir).table()


def amend_risk_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the amendments, publish the results to ``out_dir`` and return the per-cell changes."""
    store = _build_amended_store(spark, data_dir, out_dir)
    original_grid = store.grid(version=0)
    store.publish()
    return compare_grids(original_grid, read_grid(spark, store.folder))


def revised_risk_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish to ``out_dir``, merge the amendments, republish and return the changed responses."""
    store = RecordStore(
        inputs.records(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    store.publish()
    store.merge(read_table(spark, data_dir, "record_amendments"))
    store.publish()
    old_index = CellIndex.of(store.grid(version=0))
    new_index = CellIndex.of(read_grid(spark, store.folder))
    return find_changed_responses(
        inputs.load_search_circles(spark, data_dir), old_index, new_index
    )


def _build_amended_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> RecordStore:
    store = RecordStore(
        inputs.records(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    store.merge(read_table(spark, data_dir, "record_amendments"))
    return store
