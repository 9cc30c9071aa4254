"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.schemas import INPUT_TABLES
from hazardgrid.sources.files import build_file_stream_reader


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    # File streams accept a directory or a glob pattern, but only a glob also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        build_file_stream_reader(spark, **options)
        .schema(INPUT_TABLES[name])
        .parquet(pattern)
    )
