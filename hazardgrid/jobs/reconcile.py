"""Reconciliation checks to run on a results directory before serving it."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgrid.functions import measures
from hazardgrid.schemas import CELL_KEYS
from hazardgrid.sources import results

# The result tables use different column names for the same metrics.
_COLUMN_ALIASES = {
    "total_accidents": "accidents",
    "accident_count": "accidents",
    "count": "accidents",
    "total_deaths": "deaths",
    "total_injuries": "injuries",
}
_METRIC_COLUMNS = ["accidents", "deaths", "injuries", "risk_score"]


def read_published_rows(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read and union the five outputs, returning each row's string key and stored metrics."""
    tables = [
        _normalize_schema(output.read(spark, results_dir)).select(
            F.lit(output.name).alias("output_name"), "*"
        )
        for output in results.OUTPUTS
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return combined.fillna("", ["row_key"])


def reconcile_totals(tables: Mapping[str, DataFrame], grid: DataFrame) -> DataFrame:
    """Return one summary row per result table, including how many grid accidents it is missing."""
    totals = [
        _normalize_schema(df).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("row_key").isNull()).alias("null_keys"),
            *measures.sum_columns("accidents", "deaths"),
        )
        for name, df in tables.items()
    ]
    grid_accidents = grid.agg(measures.sum_or_zero("total_accidents")).scalar()
    missing_accidents = grid_accidents - F.col("accidents")
    return reduce(DataFrame.union, totals).withColumn(
        "accidents_left_out", missing_accidents
    )


def _normalize_schema(df: DataFrame) -> DataFrame:
    if df.columns[:2] == CELL_KEYS:
        lat, lng = (
            F.col(name).cast("decimal(9,2)").cast("string") for name in CELL_KEYS
        )
        key = F.concat(lat, F.lit(","), lng)
    else:
        key = F.col(df.columns[0]).cast("string")
    renamed = df.withColumnsRenamed(_COLUMN_ALIASES)
    return renamed.select(
        key.alias("row_key"), *(n for n in _METRIC_COLUMNS if n in renamed.columns)
    )
