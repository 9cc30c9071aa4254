"""Claim frequency: a Poisson tariff over location risk, vehicle type and age."""

import datetime
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import geo, measures
from hazardgrid.joins import materialize_lookup
from hazardgrid.models.glm import POISSON, fit_glm
from hazardgrid.operators.cleaning import assign_cells
from hazardgrid.operators.grid import with_cell_values
from hazardgrid.operators.insurance import covered_days
from hazardgrid.runtime import materialize

FIRST_HOLDOUT_START = datetime.date(2025, 10, 1)

# Other and unknown ages are rated at the base level.
_AGE_BANDS = ((16, 25), (26, 29), (60, 69), (70, 120))

# Pseudo-count of claims per vehicle type, which shrinks rare types towards the base level.
_PRIOR_CLAIMS = 1.0

# The fit has converged when an iteration improves the log-likelihood by less than this.
_MIN_LOG_LIKELIHOOD_GAIN = 0.01
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Tariff:
    """Claims per covered day: log-linear in the rating factors, times a vehicle type's relativity.

    ``relativities`` has one row per vehicle type seen in training, including null.
    """

    coefficients: Sequence[float]
    relativities: DataFrame

    def with_expected_claims(self, rated_policies: DataFrame) -> DataFrame:
        """Add expected claims over the policy term. Unseen vehicle types are rated at the base level."""
        rate = _daily_rate(self.coefficients, _rating_factors().values())
        expected = F.col("covered_days") * rate * F.coalesce("relativity", F.lit(1.0))
        with_relativity = rated_policies.join(
            self.relativities, F.expr("vehicle_type <=> rated_type"), "left"
        )
        return with_relativity.select(
            *rated_policies.columns, expected.alias("expected_claims")
        )


def prepare_rated_policies(policies: DataFrame, grid: DataFrame) -> DataFrame:
    """Return policies with exposure, adding ``covered_days`` and ``cell_risk_score`` (default 0)."""
    in_bounds = geo.in_box()
    policies_with_cells = assign_cells(policies.filter(covered_days() > 0))
    return with_cell_values(policies_with_cells, grid, "risk_score").select(
        *policies.columns,
        covered_days().alias("covered_days"),
        F.coalesce(F.when(in_bounds, F.col("risk_score")), F.lit(0.0)).alias(
            "cell_risk_score"
        ),
    )


def fit_tariff(rated_policies: DataFrame) -> Tariff:
    """Fit a tariff on the rows from ``prepare_rated_policies`` that have a known claim count.

    Coefficients and relativities are fitted alternately. The factors have at most 5 x 101
    combinations, and only their totals are collected, regardless of vehicle type cardinality.

    Raises:
        ArithmeticError: if the fit does not converge.
    """
    factors = _rating_factors()
    totals = materialize(
        rated_policies.filter(F.col("claim_count") >= 0)
        .withColumns(factors)
        .groupBy(F.col("vehicle_type").alias("rated_type"), *factors)
        .agg(*measures.sum_columns("claim_count", "covered_days"))
    )
    type_window = Window.partitionBy("rated_type")
    with_relativity = totals.withColumn("relativity", F.lit(1.0))
    prev_coefs = None
    for _ in range(_MAX_ITERATIONS):
        aggregations = F.sum("claim_count"), F.expr("sum(covered_days * relativity)")
        rating_classes = sorted(
            with_relativity.groupBy(*factors).agg(*aggregations).collect()
        )
        matrix = np.array(rating_classes, dtype=float).reshape(-1, len(factors) + 2)
        features = matrix[:, :-2]
        claims = matrix[:, -2]
        exposure = matrix[:, -1]
        if claims.sum() == 0:
            # With no observed claims, assume half a claim over the observed exposure plus one year.
            return _build_tariff(
                [math.log(0.5 / (exposure.sum() + 365))], with_relativity
            )
        coefs = fit_glm(POISSON, features, claims, exposure)
        base_claims = F.col("covered_days") * _daily_rate(
            coefs.tolist(), map(F.col, factors)
        )
        actual = F.sum("claim_count").over(type_window)
        expected = F.sum(base_claims).over(type_window)
        with_relativity = totals.withColumn(
            "relativity", (actual + _PRIOR_CLAIMS) / (expected + _PRIOR_CLAIMS)
        )
        if (
            prev_coefs is not None
            and _log_likelihood_gain(features @ (coefs - prev_coefs)[1:], claims)
            < _MIN_LOG_LIKELIHOOD_GAIN
        ):
            return _build_tariff(coefs.tolist(), with_relativity)
        prev_coefs = coefs
    raise ArithmeticError(f"the tariff did not converge in {_MAX_ITERATIONS} turns")


def predict_claim_frequency(
    policies: DataFrame,
    grid: DataFrame,
    first_holdout_start: datetime.date = FIRST_HOLDOUT_START,
) -> DataFrame:
    """Predict ``expected_claims`` for holdout policies, using a tariff fitted on earlier policies."""
    rated_policies = prepare_rated_policies(policies, grid)
    in_training = F.col("start_date") < F.lit(first_holdout_start)
    scored = fit_tariff(rated_policies.filter(in_training)).with_expected_claims(
        rated_policies.filter(~in_training)
    )
    return scored.select(
        "policy_id", "covered_days", "cell_risk_score", "claim_count", "expected_claims"
    )


def _rating_factors() -> dict[str, Column]:
    """Return the rating factors. Risk has linear and square-root terms so its effect can level off."""
    risk = F.rint("cell_risk_score") / 100
    age = F.col("driver_age")
    age_indicators = {
        f"from_{band[0]}": F.when(age.between(*band), 1).otherwise(0)
        for band in _AGE_BANDS
    }
    return {"risk": risk, "root_of_risk": F.sqrt(risk), **age_indicators}


def _daily_rate(coefficients: Sequence[float], factors: Iterable[Column]) -> Column:
    intercept, *slopes = coefficients
    return F.exp(
        sum(
            (slope * factor for slope, factor in zip(slopes, factors)), F.lit(intercept)
        )
    )


def _log_likelihood_gain(log_rate_deltas: np.ndarray, claims: np.ndarray) -> float:
    """Approximate the log-likelihood gain, ignoring uniform shifts, which the relativities absorb."""
    return (
        claims
        @ np.square(log_rate_deltas - np.average(log_rate_deltas, weights=claims))
        / 2
    )


def _build_tariff(
    coefficients: Sequence[float], totals_with_relativity: DataFrame
) -> Tariff:
    relativities = totals_with_relativity.groupBy("rated_type").agg(
        F.max("relativity").alias("relativity")
    )
    return Tariff(coefficients, materialize_lookup(relativities))
