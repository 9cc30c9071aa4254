"""Named aggregate expressions over accidents that can be combined in a single ``groupBy``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardgrid.config import DAYPARTS, FATAL_CLASS, INJURY_CLASS, INTERSECTION, RAIN
from hazardgrid.functions.scoring import accident_raw_score, is_fatal


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str, prefix: str = "") -> list[Column]:
    """Sum each column as in ``sum_or_zero``, aliased to its name with an optional prefix."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {prefix}{name}") for name in names]


def conditional_counts(**conditions: str) -> list[Column]:
    """Count the rows matching each SQL condition, using its keyword as the alias."""
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def casualty_totals(prefix: str = "") -> list[Column]:
    """Return ``accidents``, ``deaths`` and ``injuries`` totals, each with the given prefix."""
    return [
        F.expr(f"count(*) AS {prefix}accidents"),
        *sum_columns("deaths", "injuries", prefix=prefix),
    ]


def fatal_counts() -> list[Column]:
    """Count all ``accidents`` and the ``fatal_accidents`` with at least one death."""
    return [
        F.count("*").alias("accidents"),
        F.count_if(is_fatal()).alias("fatal_accidents"),
    ]


def total_raw_score() -> Column:
    """Compute the group's raw score using the standard weights."""
    return sum_or_zero(accident_raw_score()).alias("risk_score_raw")


def severity_counts() -> list[Column]:
    """Count accidents in the fatal and injury severity classes, ignoring other classes."""
    return conditional_counts(
        a1_fatal_count=f"severity_class = '{FATAL_CLASS}'",
        a2_injury_count=f"severity_class = '{INJURY_CLASS}'",
    )


def daypart_counts() -> list[Column]:
    """Count accidents per daypart, ignoring null and out-of-range hours."""
    conditions = {
        f"{name}_count": f"hour >= {start_hour} AND hour <= {end_hour}"
        for name, (start_hour, end_hour) in DAYPARTS.items()
    }
    return conditional_counts(**conditions)


def condition_counts() -> list[Column]:
    """Count accidents in rain and accidents at intersections."""
    return conditional_counts(
        rainy_count=f"weather = '{RAIN}'",
        intersection_count=f"road_type = '{INTERSECTION}'",
    )


def sample_cause() -> Column:
    """Return the group's first cause in code point order, so the result is deterministic."""
    return F.expr("min(cause) AS sample_cause")


def avg_speed_limit() -> Column:
    """Return the mean of the non-null speed limits."""
    return F.expr("avg(speed_limit) AS avg_speed_limit")


def speed_limit_partials() -> list[Column]:
    """Return the sum and count of non-null speed limits as mergeable partial aggregates."""
    return [
        F.expr("sum(speed_limit) AS limit_sum"),
        F.expr("count(speed_limit) AS limits"),
    ]


def merge_avg_speed_limit() -> Column:
    """Merge the ``speed_limit_partials`` of several groups into one ``avg_speed_limit``."""
    return F.expr("try_divide(sum(limit_sum), sum(limits)) AS avg_speed_limit")


def active_months() -> Column:
    """Return the distinct months in numeric order as a comma-separated string, e.g. ``2,10``."""
    months = "CAST(sort_array(collect_set(month)) AS ARRAY<STRING>)"
    return F.expr(f"concat_ws(',', {months}) AS active_months_str")


def cell_profile() -> list[Column]:
    """Return the published grid's per-cell aggregates, excluding casualties and scores."""
    return [
        *severity_counts(),
        *daypart_counts(),
        *condition_counts(),
        sample_cause(),
        avg_speed_limit(),
        active_months(),
    ]


def mean_score(tenths_sum: str, cells: str, decimals: int) -> Column:
    """Compute the mean score from partial sums (``tenths_sum``) and cell counts (``cells``).

    Rounds half up using integer arithmetic. These means often fall exactly on a rounding boundary,
    where a floating-point sum would make the last digit depend on row order.
    """
    scaled_sum = f"sum({tenths_sum}) * {10 ** (decimals - 1)}"
    count = f"nullif(sum({cells}), 0)"
    return F.expr(f"((2 * {scaled_sum} + {count}) DIV (2 * {count})) / {10**decimals}")


def approx_quantiles(
    value: Column, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Compute named quantiles from one mergeable sketch, with rank error up to ``1 / accuracy``."""
    sketch = F.percentile_approx(value, list(quantiles.values()), accuracy)
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]
