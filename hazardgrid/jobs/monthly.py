"""Persisted monthly risk grids, updated incrementally as source files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgrid.functions import measures
from hazardgrid.operators.cleaning import clean_accidents, filter_valid_months
from hazardgrid.operators.grid import TOTAL_COLUMNS, cell_totals
from hazardgrid.operators.trends import monthly_risk_grids
from hazardgrid.runtime import materialize
from hazardgrid.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from hazardgrid.sources.batches import BatchTable

_CONTRIBUTION_SCHEMA = build_schema(
    source_file=TEXT,
    month=INT,
    grid_lat=DOUBLE,
    grid_lng=DOUBLE,
    **dict.fromkeys(TOTAL_COLUMNS, LONG),
)
_GRID_SCHEMA = build_schema(
    month=INT,
    grid_lat=DOUBLE,
    grid_lng=DOUBLE,
    total_accidents=LONG,
    risk_score_raw=LONG,
    risk_score=DOUBLE,
    risk_level=TEXT,
    previous_level=TEXT,
)


class MonthlyGrids:
    """Storage for the ``grids`` table, partitioned by month, and each source file's cell totals."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._grids_path = f"{base_dir}/grids"
        self._contributions = BatchTable(
            spark, f"{base_dir}/contributions", _CONTRIBUTION_SCHEMA
        )

    def load(self, records: DataFrame) -> None:
        """Load complete source files and overwrite only the affected month partitions.

        These are each month in the input and the following month, whose ``previous_level`` depends
        on it. Reloading a file adds no data but still rewrites its partitions, so a retry completes
        an interrupted load.
        """
        accidents = filter_valid_months(clean_accidents(records))
        input_totals = materialize(cell_totals(accidents, by=["source_file", "month"]))
        loaded_files = self._contributions.read().select("source_file").distinct()
        self._contributions.append(
            input_totals.join(loaded_files, "source_file", "left_anti")
        )

        month = F.col("month")
        input_months = input_totals.agg(F.collect_set(month)).first()[0]
        affected_months = {m + offset for m in input_months for offset in (0, 1)}
        totals = (
            self._contributions.read()
            .filter(month.isin(affected_months | {m - 1 for m in input_months}))
            .groupBy(month, "grid_lat", "grid_lng")
            .agg(*measures.sum_columns(*TOTAL_COLUMNS))
        )
        (
            monthly_risk_grids(totals)
            .filter(month.isin(affected_months))
            .hint("rebalance", month)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self._grids_path, mode="overwrite", partitionBy="month")
        )

    def grids(self) -> DataFrame:
        """Read the persisted grids for all months."""
        return (
            self._spark.read.schema(_GRID_SCHEMA)
            .parquet(self._grids_path)
            .select(*_GRID_SCHEMA.names)
        )
