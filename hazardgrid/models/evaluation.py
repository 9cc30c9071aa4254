"""Evaluate predicted probabilities against observed outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.functions import measures
from hazardgrid.operators.ranking import compute_distribution, log_bucket
from hazardgrid.runtime import materialize_with_metrics


def compute_calibration(
    scored: DataFrame, probability_col: str, label_col: str, bands: int = 10
) -> DataFrame:
    """Compute ``expected`` and ``actual`` outcomes per quantile band, numbered by rising probability.

    Rows with equal probabilities share a band. Every band also includes ``roc_auc``, the exact area
    under the ROC curve over all rows, which is null unless both classes are present.
    """
    weights = {
        "actual": F.expr(f"int({label_col})"),
        "others": F.expr(f"int(NOT {label_col})"),
    }
    negatives_below_fraction = "try_divide(others_below + others / 2, others_total)"
    calibration, metrics = materialize_with_metrics(
        compute_distribution(
            scored,
            probability_col,
            log_bucket(f"{probability_col} * 1e6"),
            weights=weights,
        )
        .groupBy(F.expr(f"int(rows_below * {bands} DIV rows_total) + 1 AS band"))
        .agg(
            F.max(probability_col).alias("up_to_probability"),
            F.sum("rows").alias("cases"),
            F.expr(f"sum(rows * {probability_col}) AS expected"),
            *measures.sum_columns("actual"),
            F.expr(
                f"sum(try_divide(actual, actual_total) * {negatives_below_fraction}) AS roc_auc"
            ),
        ),
        roc_auc="sum(roc_auc)",
    )
    return calibration.withColumn("roc_auc", F.lit(metrics["roc_auc"]).cast("double"))
