"""Readers for police deliveries: directories of CSV files whose column order may vary by file.

Spark's CSV reader applies one file's header to all files, silently misreading the others. Instead,
a delivery is loaded as a table of lines (``file_name``, ``line_no``, ``line_text``) from a
directory or its archive, and each line is joined to the field positions of its source file.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgrid.config import SOURCE_HEADERS, SOURCE_FILE_PREFIX, SOURCE_FILE_SUFFIX
from hazardgrid.functions.csv import split_csv_line, unquote_sql
from hazardgrid.functions.text import is_blank
from hazardgrid.joins import broadcast_if_small
from hazardgrid.runtime import (
    materialize_with_metrics,
    bind_to_session,
    clone_session,
    with_costly_columns,
)
from hazardgrid.sources.files import build_file_stream_reader

logger = logging.getLogger(__name__)

STATUS_READ = "read"
STATUS_IGNORED = "ignored"
STATUS_MISSING_FIELDS = "missing_fields"

_MAX_LINE_NO = 2**63 - 1
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class DeliveryFormat:
    """A delivery's file naming convention and its mapping from field names to CSV headers."""

    prefix: str = SOURCE_FILE_PREFIX
    suffix: str = SOURCE_FILE_SUFFIX
    headers: Mapping[str, str] = field(default_factory=SOURCE_HEADERS.copy)

    @property
    def pattern(self) -> str:
        """Glob pattern matching the delivery's file names."""
        return f"{self.prefix}*{self.suffix}"

    def matches(self, file_name: Column) -> Column:
        """Check whether a file name has the expected prefix and suffix (case-sensitive)."""
        return file_name.startswith(self.prefix) & file_name.endswith(self.suffix)


POLICE_FORMAT = DeliveryFormat()


class Delivery(NamedTuple):
    """A delivery's party records and their count, which is computed during header detection."""

    records: DataFrame
    record_count: int


def read_lines(spark: SparkSession, input_dir: str, pattern: str = "*") -> DataFrame:
    """Read the lines of the UTF-8 files directly in ``input_dir`` that match ``pattern``.

    Line numbers must be the same on every scan, but Spark packs files into partitions based on the
    cores and config at execution time. The scan therefore uses a cloned session with these values
    pinned. The result is bound to the caller's session, which is left unchanged.
    """
    scan_session = clone_session(spark)
    if scan_session.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        scan_session.conf.set(
            _MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism
        )
    lines = add_line_numbers(
        _with_file_metadata(scan_session.read.text(input_dir, pathGlobFilter=pattern))
    )
    return bind_to_session(spark, lines)


def stream_lines(
    spark: SparkSession, input_dir: str, pattern: str, **options: str
) -> DataFrame:
    """Stream lines as files arrive in ``input_dir``. Pass each batch to ``add_line_numbers``."""
    return _with_file_metadata(
        build_file_stream_reader(spark, **options).text(
            input_dir, pathGlobFilter=pattern
        )
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` that is lowest for each file's first line, keeping large files split.

    The numbers are derived directly from the scan, so they are deterministic across task retries.
    """
    line_no_expr = f"if(in_first_split, monotonically_increasing_id(), {_MAX_LINE_NO})"
    return lines.selectExpr("file_name", f"{line_no_expr} AS line_no", "line_text")


def detect_file_layouts(
    lines: DataFrame, file_format: DeliveryFormat = POLICE_FORMAT
) -> DataFrame:
    """Return one row per file with its ``status``, header, field positions and data line count."""
    required_headers = F.lit(list(file_format.headers.values()))
    status = (
        F.when(~file_format.matches(F.col("file_name")), STATUS_IGNORED)
        .when(F.array_contains("positions", 0), STATUS_MISSING_FIELDS)
        .otherwise(STATUS_READ)
    )
    return (
        lines.withColumn("is_filled", ~is_blank("line_text"))
        .groupBy("file_name")
        .agg(
            F.expr("min(struct(line_no, is_filled, line_text)) AS header"),
            F.expr("count_if(is_filled) AS filled_lines"),
        )
        .withColumn(
            "names",
            split_csv_line(r"regexp_replace(header.line_text, r'^\x{FEFF}', '')"),
        )
        .withColumn("names", F.expr(f"transform(names, name -> {unquote_sql('name')})"))
        .withColumn(
            "positions",
            F.transform(required_headers, lambda name: F.array_position("names", name)),
        )
        .withColumn("status", status)
        .selectExpr(
            "file_name",
            "status",
            "header.line_no AS header_line",
            "xxhash64(header.line_text) AS header_hash",
            "size(names) AS header_fields",
            "CAST(positions AS ARRAY<INT>)",
            "filled_lines - int(header.is_filled) AS data_lines",
        )
    )


def split_lines(
    lines: DataFrame, layouts: DataFrame, file_format: DeliveryFormat = POLICE_FORMAT
) -> DataFrame:
    """Parse the data lines of the files in ``layouts`` into named fields and a field count.

    Headers are identified by both text hash and line number, so renumbering cannot drop a record.
    """
    field_names = list(file_format.headers)
    file_cols = ["file_name", "status", "header_fields"]
    raw_exprs = (
        f"get(fields, positions[{index}] - 1) AS {name}"
        for index, name in enumerate(field_names)
    )
    value_exprs = (
        f"""if({name} IN ('', '""'), NULL, {unquote_sql(name)}) AS {name}"""
        for name in field_names
    )
    return (
        lines.filter(~is_blank("line_text"))
        .join(layouts, "file_name")
        .filter("line_no > header_line OR xxhash64(line_text) != header_hash")
        .transform(with_costly_columns, {"fields": split_csv_line("line_text")})
        .selectExpr(*file_cols, "size(fields) AS line_fields", *raw_exprs)
        .selectExpr(*file_cols, "line_fields", *value_exprs)
    )


def parse_delivery(
    lines: DataFrame, file_format: DeliveryFormat = POLICE_FORMAT
) -> Delivery:
    """Parse each data line of a delivery into ``file_name`` and the required fields as strings.

    Files missing a required header are skipped with a warning.

    Raises:
        FileNotFoundError: if no file name matches.
    """
    lines = lines.filter(file_format.matches(F.col("file_name")))
    layouts, metrics = materialize_with_metrics(
        detect_file_layouts(lines, file_format),
        files="count(*)",
        skipped=f"count_if(status != '{STATUS_READ}')",
        records=f"sum(if(status = '{STATUS_READ}', data_lines, 0))",
    )
    if not metrics["files"]:
        raise FileNotFoundError(
            f"the delivery holds no {file_format.pattern} file with content"
        )
    is_valid = F.col("status") == STATUS_READ
    if metrics["skipped"]:
        for (file_name,) in (
            layouts.filter(~is_valid).select("file_name").toLocalIterator()
        ):
            logger.warning("skipping %s, which lacks a required header", file_name)
    valid_layouts = broadcast_if_small(layouts.filter(is_valid), metrics["files"])
    records = split_lines(lines, valid_layouts, file_format).select(
        "file_name", *file_format.headers
    )
    return Delivery(records, metrics["records"])


def read_delivery(
    spark: SparkSession, input_dir: str, file_format: DeliveryFormat = POLICE_FORMAT
) -> Delivery:
    """Read a directory of CSV files and parse it with ``parse_delivery``."""
    return parse_delivery(
        read_lines(spark, input_dir, file_format.pattern), file_format
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    # Spark reports file names as URI paths, where "+" is a literal plus, not an encoded space.
    name_col = "_metadata.file_name"
    return text_df.selectExpr(
        f"if(contains({name_col}, '%'), url_decode(replace({name_col}, '+', '%2B')), {name_col}) AS file_name",
        "_metadata.file_block_start = 0 AS in_first_split",
        "value AS line_text",
    )
