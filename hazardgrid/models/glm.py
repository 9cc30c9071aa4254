"""Ridge-penalised generalised linear models for small tables of grouped counts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Family:
    """A GLM family, defined by its inverse link (``mean``) and variance functions."""

    mean: Callable[[np.ndarray], np.ndarray]
    variance: Callable[[np.ndarray], np.ndarray]


LOGISTIC = Family(
    mean=lambda logit: 1 / (1 + np.exp(-logit)), variance=lambda p: p * (1 - p)
)
POISSON = Family(mean=np.exp, variance=lambda rate: rate)


def fit_glm(
    family: Family, features: np.ndarray, events: np.ndarray, exposure: np.ndarray
) -> np.ndarray:
    """Fit an intercept and one coefficient per column of ``features`` using Newton's method.

    Each row is a group with ``events`` out of ``exposure``. The fit minimises the negative log
    likelihood plus half the sum of the squared coefficients; the intercept is not penalised.

    Raises:
        ArithmeticError: if the fit does not converge.
    """
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(events.sum() / exposure.sum())
    for _ in range(_MAX_ITERATIONS):
        mean = family.mean(design @ coefficients)
        gradient = design.T @ (exposure * mean - events) + penalty @ coefficients
        hessian = (design.T * (exposure * family.variance(mean))) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        # Damp the step so that no group's linear predictor changes by more than 1.
        coefficients -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < _TOLERANCE:
            return coefficients
    raise ArithmeticError(f"the fit did not converge in {_MAX_ITERATIONS} steps")
