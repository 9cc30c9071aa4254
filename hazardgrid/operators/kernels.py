"""NumPy kernels that run inside Spark tasks on bounded batches of data."""

import sys
from collections.abc import Iterable

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` with the lowest node id in their connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def compute_shortest_path_costs(
    costs: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the shortest-path cost for each 4-connected raster in a batch.

    A path's cost is the sum of the cells it enters. ``costs`` is indexed ``[row, column, raster]``;
    ``sources`` and ``targets`` hold (row, column) coordinates with shape ``(2, num_rasters)``.
    Each relaxation sweep is vectorised across rows or columns and across rasters. A raster has
    converged once an iteration improves none of its distances.
    """
    path_costs = np.empty(costs.shape[2], np.int64)
    pending = np.arange(costs.shape[2])
    distances = np.full(costs.shape, np.iinfo(np.int64).max // 2)
    distances[*sources, pending] = 0

    def get_sweep_views(rasters: np.ndarray) -> list[np.ndarray]:
        transposed = rasters.swapaxes(0, 1)
        return [rasters, transposed, rasters[::-1], transposed[::-1]]

    while len(pending):
        previous_distances = distances.copy()
        for lines, line_costs in zip(
            get_sweep_views(distances), get_sweep_views(costs)
        ):
            for previous_line, line, cost in zip(lines, lines[1:], line_costs[1:]):
                np.minimum(line, previous_line + cost, out=line)
        path_costs[pending] = distances[*targets[:, pending], np.arange(len(pending))]
        improved = (distances != previous_distances).any(axis=(0, 1))
        pending = pending[improved]
        distances = distances.compress(improved, axis=2)
        costs = costs.compress(improved, axis=2)
    return path_costs


def find_heavy_hitters(
    chunks: Iterable[np.ndarray], capacity: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Find frequent values with a Misra-Gries summary (Misra and Gries, 1982).

    Returns up to ``capacity`` values, their estimated counts and the total item count n. Counts are
    never overestimated, and are underestimated by at most ``n / (capacity + 1)``.
    """
    values = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    total = 0
    for chunk in chunks:
        values, inverse = np.unique(
            np.concatenate([values, chunk]), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.concatenate([counts, np.ones(len(chunk))])
        ).astype(np.int64)
        if len(values) > capacity:
            counts -= np.partition(counts, -capacity - 1)[-capacity - 1]
            values = values[counts > 0]
            counts = counts[counts > 0]
        total += len(chunk)
    return values, counts, total


def poisson_bootstrap(
    values: np.ndarray,
    counts: np.ndarray,
    quantiles: list[float],
    replicates: int,
    seed: int,
) -> np.ndarray:
    """Return Poisson bootstrap quantiles of a sum in which ``values[i]`` occurs ``counts[i]`` times."""
    draws = np.random.default_rng(seed).poisson(counts, (replicates, len(counts)))
    return np.quantile(draws @ values.astype(float), quantiles, method="inverted_cdf")
