"""Expressions that derive raw scores, normalised 0-100 scores and risk levels from casualties."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardgrid.config import (
    DAYPARTS,
    STANDARD_THRESHOLDS,
    STANDARD_WEIGHTS,
    RiskThresholds,
    RiskWeights,
)
from hazardgrid.functions import double

HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"
NO_DATA = "NO_DATA"
INVALID = "INVALID"


def raw_score(weights: RiskWeights = STANDARD_WEIGHTS) -> Column:
    """Return the weighted sum of a row's death, injury and accident totals."""
    return _weighted_sum(weights, "total_deaths", "total_injuries", "total_accidents")


def accident_raw_score(weights: RiskWeights = STANDARD_WEIGHTS) -> Column:
    """Return a single accident's contribution to its group's raw score."""
    return _weighted_sum(weights, "bigint(deaths)", "bigint(injuries)", "1")


def is_fatal() -> Column:
    """Check whether an accident has any deaths, regardless of its severity class."""
    return F.expr("deaths > 0")


def percent_of(value: str, max_value: str) -> Column:
    """Return ``value`` as an unrounded percentage of a positive ``max_value``, otherwise 0."""
    return F.expr(f"if({max_value} > 0, try_divide({value}, {max_value}) * 100, 0D)")


def relative_score(score: str, max_score: str) -> Column:
    """Normalise a raw score to the published scale: 0 to 100 with one decimal place."""
    return F.round(percent_of(score, max_score), 1)


def risk_level(score: str, thresholds: RiskThresholds = STANDARD_THRESHOLDS) -> Column:
    """Classify a published score as HIGH, MEDIUM or LOW, or NO_DATA if it is null."""
    return F.expr(f"""
        CASE
            WHEN {score} IS NULL THEN '{NO_DATA}'
            WHEN {score} < {double(thresholds.medium)} THEN '{LOW}'
            WHEN {score} < {double(thresholds.high)} THEN '{MEDIUM}'
            ELSE '{HIGH}'
        END""")


def score_to_tenths(score: str) -> Column:
    """Convert a published score to integer tenths so that sums are independent of row order."""
    return F.expr(f"floor({score} * 10 + 0.5D)")


def daypart(hour: str) -> Column:
    """Return the daypart name, or null if the hour is null or out of range."""
    cases = " ".join(
        f"WHEN {hour} >= {start_hour} AND {hour} <= {end_hour} THEN '{name}'"
        for name, (start_hour, end_hour) in DAYPARTS.items()
    )
    return F.expr(f"CASE {cases} END")


def _weighted_sum(
    weights: RiskWeights, deaths: str, injuries: str, accidents: str
) -> Column:
    return F.expr(
        f"{weights.deaths} * {deaths} + {weights.injuries} * {injuries}"
        f" + {weights.accidents} * {accidents}"
    )
