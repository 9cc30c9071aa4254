"""Monthly accident forecasts per cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.functions import measures
from hazardgrid.models import HOLDOUT_MONTHS, TRAINING_MONTHS
from hazardgrid.operators.grid import is_own_cell, neighbour_cell_key, surroundings
from hazardgrid.runtime import materialize
from hazardgrid.schemas import CELL_KEYS

_TRAINING_MONTH_RANGE = range(TRAINING_MONTHS[0], TRAINING_MONTHS[1] + 1)
_HOLDOUT_MONTH_RANGE = range(HOLDOUT_MONTHS[0], HOLDOUT_MONTHS[1] + 1)
_MIDDLE_MONTH = sum(_TRAINING_MONTH_RANGE) / len(_TRAINING_MONTH_RANGE)
_MONTH_VARIANCE = (len(_TRAINING_MONTH_RANGE) ** 2 - 1) / 12

# The grid-wide total is assumed to stay at its average over this many recent months.
_RECENT_MONTHS = 3

# Weight of a neighbouring cell's accidents in a cell's trend estimate, relative to its own.
_NEIGHBOUR_WEIGHT = 0.3


def forecast_cell_accidents(accidents: DataFrame) -> DataFrame:
    """Return expected and actual accidents per cell and holdout month, fitted on the training months.

    Each cell's historical rate is extrapolated with a trend multiplier between 0 and 2, and the
    results are scaled to the recent grid-wide monthly average.
    """
    month = F.col("month")
    training_count = F.col("past_accidents")
    in_training = month.between(*TRAINING_MONTHS)
    cells = materialize(
        accidents.groupBy(*CELL_KEYS)
        .agg(
            F.count_if(in_training).alias("past_accidents"),
            F.count_if(
                in_training & (month >= _TRAINING_MONTH_RANGE[-_RECENT_MONTHS])
            ).alias("recent"),
            F.sum(F.when(in_training, month)).alias("month_sum"),
            F.array(
                *(
                    F.count_if(month == holdout_month)
                    for holdout_month in _HOLDOUT_MONTH_RANGE
                )
            ).alias("actual"),
        )
        .filter(training_count > 0)
    )
    growth = 2 / (1 + F.exp(-2 * F.col("slope") * (month - _MIDDLE_MONTH)))
    shares = materialize(
        cells.join(_estimate_trend_slopes(cells), CELL_KEYS)
        .select("*", F.posexplode("actual").alias("ahead", "actual_accidents"))
        .withColumn("month", F.col("ahead") + _HOLDOUT_MONTH_RANGE[0])
        .withColumn("share", training_count * growth)
    )
    recent_average = F.greatest(F.sum("recent"), F.lit(0.5)) / _RECENT_MONTHS
    scales = shares.groupBy(month).agg((recent_average / F.sum("share")).alias("scale"))
    expected = (F.col("share") * F.col("scale")).alias("expected_accidents")
    return shares.join(scales, "month").select(
        *CELL_KEYS, month, training_count, "actual_accidents", expected
    )


def _estimate_trend_slopes(cells: DataFrame) -> DataFrame:
    """Estimate each cell's monthly growth relative to the whole grid, using empirical Bayes.

    ``score`` and ``information`` come from a Poisson regression on the month. Overdispersion across
    cells gives the variance of the true trends, which controls the shrinkage towards zero.
    """
    training_count = F.col("past_accidents")
    score = F.col("score")
    information = F.col("information")
    mean_month = (
        cells.agg(F.sum("month_sum") / F.sum(training_count)).first()[0]
        or _MIDDLE_MONTH
    )
    cell_stats = cells.withColumns(
        {
            "score": F.col("month_sum") - training_count * mean_month,
            "information": training_count * _MONTH_VARIANCE,
        }
    )
    excess_variance = F.sum(score * score / information - 1) / F.sum(information)
    variance = max(cell_stats.agg(excess_variance).first()[0] or 0.0, 0.0)

    own_score, own_information, neighbour_score, neighbour_information = (
        measures.sum_or_zero(F.when(condition, statistic))
        for condition in (is_own_cell(), ~is_own_cell())
        for statistic in (score, information)
    )
    # Neighbours have their own trends, so their influence is bounded even at high accident counts.
    weight = _NEIGHBOUR_WEIGHT / (
        1 + _NEIGHBOUR_WEIGHT * variance * neighbour_information
    )
    slope = (variance * (own_score + weight * neighbour_score)) / (
        variance * (own_information + weight * neighbour_information) + 1
    )
    return (
        surroundings(cell_stats)
        .groupBy(*neighbour_cell_key())
        .agg(slope.alias("slope"))
    )
