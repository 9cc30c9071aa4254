"""Readers and writers that round-trip the published result tables losslessly."""

import csv
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardgrid import schemas
from hazardgrid.config import SOURCE_HEADERS
from hazardgrid.runtime import create_small_table
from hazardgrid.sources.files import exists

logger = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    table.write.parquet(path, mode="overwrite")
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV table at ``path`` and read it back.

    Sort order is preserved across part files when they are read in file name order.
    """
    table.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
    return _build_csv_reader(table.sparkSession).schema(table.schema).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all part files of a CSV table with the given schema, matching columns by name.

    Missing columns are filled with nulls. Police source headers are accepted as column aliases.
    """
    aliases = {header: name for name, header in SOURCE_HEADERS.items()}
    header = spark.read.text(path).first()
    if header is None:
        return create_small_table(spark, [], schema)
    file_cols = [aliases.get(name, name) for name in next(csv.reader([header.value]))]
    column_types = {field.name: field.dataType for field in schema}
    file_schema = schemas.build_schema(
        **{name: column_types.get(name, schemas.TEXT) for name in file_cols}
    )
    return _build_csv_reader(spark).schema(file_schema).csv(path).to(schema)


def _build_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads "" as null unless nullValue is overridden; unquoted empty fields remain null.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )


@dataclass(frozen=True)
class OutputTable:
    """A table in the results directory, with the SQL expressions that define its sort order."""

    name: str
    schema: StructType
    order: tuple[str, ...]

    def write(
        self, table: DataFrame, results_dir: str, single_file: bool = False
    ) -> DataFrame:
        """Overwrite the table and read it back.

        Use ``single_file`` for consumers such as spreadsheets that cannot open multiple part files.
        """
        if single_file:
            table = table.repartition(1).sortWithinPartitions(*map(F.expr, self.order))
        writer = write_parquet if self._is_parquet else write_csv
        return writer(table.select(*self.schema.names), f"{results_dir}/{self.name}")

    def read(self, spark: SparkSession, results_dir: str) -> DataFrame:
        """Read the table with its schema. If it is missing, warn and return an empty DataFrame."""
        path = f"{results_dir}/{self.name}"
        if not exists(spark, path):
            logger.warning("%s does not exist; using an empty table", path)
            return create_small_table(spark, [], self.schema)
        if self._is_parquet:
            return spark.read.schema(self.schema).parquet(path)
        return read_csv(spark, path, self.schema)

    @property
    def _is_parquet(self) -> bool:
        return self.name.endswith(".parquet")


GRID_PARQUET = OutputTable(
    "risk_grid.parquet", schemas.RISK_GRID, ("grid_lat", "grid_lng")
)
GRID_CSV = OutputTable("risk_grid_csv", schemas.RISK_GRID, ("grid_lat", "grid_lng"))
CITIES_CSV = OutputTable(
    "city_stats_csv", schemas.CITY_STATS, ("-total_accidents", "city")
)
HOURS_CSV = OutputTable("hourly_stats_csv", schemas.HOURLY_STATS, ("hour",))
CAUSES_CSV = OutputTable(
    "cause_stats_csv", schemas.CAUSE_STATS, ("-count", "cause IS NULL", "cause")
)
OUTPUTS = (GRID_PARQUET, GRID_CSV, CITIES_CSV, HOURS_CSV, CAUSES_CSV)

# Run summary tables.
RUN_TOTALS_CSV = OutputTable("run_totals_csv", schemas.RUN_TOTALS, ("raw_records",))
BUSIEST_CITIES_CSV = OutputTable(
    "busiest_cities_csv", schemas.CITY_STATS, CITIES_CSV.order
)


def read_grid(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read the published grid from Parquet if available, otherwise from CSV."""
    has_parquet = exists(spark, f"{results_dir}/{GRID_PARQUET.name}")
    return (GRID_PARQUET if has_parquet else GRID_CSV).read(spark, results_dir)


def write_features(cells: DataFrame, path: str) -> None:
    """Write the ``feature`` column as newline-delimited GeoJSON, overwriting ``path``."""
    cells.select("feature").write.mode("overwrite").text(path)


def write_responses(responses: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one JSON line per request and read the rows back.

    Each line contains ``point_id``, ``risk_level`` and a nested ``answer`` object.
    """
    json_line = F.format_string(
        '{"point_id":%s,"risk_level":"%s","answer":%s}',
        "point_id",
        "risk_level",
        "answer",
    )
    responses.select(json_line).write.mode("overwrite").text(path)
    return responses.sparkSession.read.schema(responses.schema).json(path)
