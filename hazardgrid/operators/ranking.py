"""Exact ranks, shares and medians for groups too large to sort in one task.

A window function sorts each group in a single task. Here rows are split into range buckets: each
bucket is sorted independently and then offset by the totals of the preceding buckets. The bucket
expression must be non-decreasing in the sort order, and grouping columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazardgrid.functions import measures


def log_bucket(value_col: str) -> Column:
    """Assign non-negative values of unknown range to logarithmic buckets, each about 1.5% wide."""
    return F.expr(f"floor(log1p({value_col}) * 64)")


def compute_distribution(
    df: DataFrame,
    value_col: str,
    bucket: Column,
    by: Sequence[str] = (),
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the cumulative frequency distribution, with one row per group and distinct value.

    ``rows``, ``rows_below`` and ``rows_above`` count the group's rows with an equal, lower and higher
    value, and ``rows_total`` counts them all. Each of ``weights`` is summed into four such columns.
    """
    weights = {"rows": F.lit(1), **(weights or {})}
    histogram = (
        df.groupBy(*by, value_col)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .withColumn("_bucket", bucket)
    )
    running_totals = _with_running_totals(histogram, [value_col], by, list(weights))
    above_exprs = (
        f"{name}_total - {name}_below - {name} AS {name}_above" for name in weights
    )
    return running_totals.selectExpr("*", *above_exprs)


def with_rank_stats(
    df: DataFrame,
    value_col: str,
    bucket: Column,
    by: Sequence[str] = (),
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the ``compute_distribution`` columns to each row; they are null where the value is null.

    ``df`` is read more than once, so pass a materialised DataFrame.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return df.join(
        compute_distribution(non_null_df, value_col, bucket, by, weights),
        [*by, value_col],
        "left",
    )


def compute_medians(
    df: DataFrame, value_col: str, bucket: Column, by: Sequence[str]
) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values for an even count."""
    larger_tail = F.greatest("rows_below", "rows_above")
    return (
        compute_distribution(df, value_col, bucket, by)
        .filter(2 * larger_tail <= F.col("rows_total"))
        .groupBy(*by)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], bucket: Column, output_col: str
) -> DataFrame:
    """Add a global, 1-based row number. ``order_by`` must define a total order."""
    bucketed_df = df.withColumns({"_bucket": bucket, "_one": F.lit(1)})
    row_number = (F.col("_one_below") + 1).cast("int")
    return _with_running_totals(bucketed_df, order_by, (), ["_one"]).select(
        *df.columns, row_number.alias(output_col)
    )


def sum_between(value_col: str, window: WindowSpec, start: int, end: int) -> Column:
    """Sum over ``rangeBetween(start, end)`` by subtracting two running sums; 0 for an empty frame.

    This takes a single pass, whereas Spark would recompute a sliding frame for every row.
    """

    def running_sum(upper_bound: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, upper_bound)
        return F.coalesce(F.sum(value_col).over(frame), F.lit(0))

    return running_sum(end) - running_sum(start - 1)


def _with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_below``, the sum over the group's preceding rows, and ``<name>_total``."""
    keys = [*by, "_bucket"]
    group_window = Window.partitionBy(*by)
    bucket_window = group_window.orderBy("_bucket")
    row_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        df.groupBy(*keys)
        .agg(*measures.sum_columns(*value_cols))
        .select(
            *keys,
            *(
                (F.sum(c).over(bucket_window) - F.col(c)).alias(f"{c}_below")
                for c in value_cols
            ),
            *(F.sum(c).over(group_window).alias(f"{c}_total") for c in value_cols),
        )
    )
    below_exprs = {
        f"{name}_below": F.col(f"{name}_below")
        + F.sum(name).over(row_window)
        - F.col(name)
        for name in value_cols
    }
    return df.join(offsets, keys).withColumns(below_exprs).drop("_bucket")
