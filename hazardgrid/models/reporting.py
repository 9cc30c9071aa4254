"""Estimate incurred but not reported (IBNR) accident counts."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import double, measures
from hazardgrid.joins import broadcast_if_small
from hazardgrid.operators.cleaning import filter_timestamped
from hazardgrid.operators.trends import VALUATION_DATE
from hazardgrid.runtime import materialize_with_metrics


def estimate_unreported_accidents(
    accidents: DataFrame, as_of: datetime.date = VALUATION_DATE
) -> DataFrame:
    """Return ``reported`` and ``still_expected`` accidents per city and month, up to ``as_of``.

    Recent months are undercounted because some reports arrive weeks late. A chain ladder over all
    observed delays, pooled across cities, estimates the unreported fraction of each day. That
    fraction is multiplied by the city's baseline daily rate (Bornhuetter and Ferguson, 1972), so
    months with no reports yet also get an estimate.

    The baseline rate excludes earlier months in which no city has an accident, so that a single
    outlier date does not dilute it.
    """
    as_of_sql = f"DATE '{as_of}'"
    month_start = F.expr(f"trunc(date_sub({as_of_sql}, age), 'month') AS month_start")
    triangle, age_bounds = materialize_with_metrics(
        filter_timestamped(accidents)
        .filter(f"date(greatest(occurred_at, received_at)) <= {as_of_sql}")
        .groupBy(
            "city",
            F.expr(f"datediff({as_of_sql}, date(occurred_at)) AS age"),
            F.expr(
                "greatest(datediff(date(received_at), date(occurred_at)), 0) AS delay"
            ),
        )
        .agg(F.count("*").alias("reported")),
        oldest="coalesce(max(age), 0)",
        newest="coalesce(min(age), 0)",
    )
    months, month_metrics = materialize_with_metrics(
        _estimate_completeness(triangle, age_bounds["oldest"])
        .groupBy(month_start)
        .agg(
            F.expr("sum(completeness) AS known_days"),
            F.expr("sum(1 - completeness) AS missing_days"),
            F.expr(f"any(aged > 0 OR age < {age_bounds['newest']}) AS is_on_record"),
        ),
        months="count(*)",
        known_days="sum(if(is_on_record, known_days, 0))",
    )
    first_month_sql = f"trunc(date_sub({as_of_sql}, {age_bounds['oldest']}), 'month')"
    unreported = (
        triangle.groupBy("city")
        .agg(
            F.expr(
                f"try_divide(sum(reported), {double(month_metrics['known_days'])}) AS daily_rate"
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence({first_month_sql}, {as_of_sql}, INTERVAL 1 MONTH)) month_start",
        )
        .join(broadcast_if_small(months, month_metrics["months"]), "month_start")
        .selectExpr(
            "city", "month_start", "daily_rate * missing_days AS still_expected"
        )
    )
    return (
        triangle.select("city", month_start, "reported")
        .unionByName(unreported, allowMissingColumns=True)
        .groupBy("city", "month_start")
        .agg(*measures.sum_columns("reported", "still_expected"))
    )


def _estimate_completeness(triangle: DataFrame, max_age: int) -> DataFrame:
    """Estimate the fraction of accidents reported by each ``age``, with one row per calendar day."""
    cumulative_window = Window.orderBy("age")
    older_ages_window = Window.orderBy(F.desc("age")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Count the accidents that are at least this old and were reported by this age.
    cumulative_reported = F.expr("sum(arrived - aged)").over(cumulative_window) + F.col(
        "aged"
    )
    # The development factor is undefined for a delay with no earlier reports, so default to 1.
    inverse_development_factor = F.expr(
        "if(known > arrived, (known - arrived) / known, 1)"
    )
    return (
        triangle.selectExpr("stack(2, delay, reported, 0L, age, 0L, reported)")
        .union(
            triangle.sparkSession.range(max_age + 1).selectExpr("int(id)", "0L", "0L")
        )
        .toDF("age", "arrived", "aged")
        .groupBy("age")
        .agg(*measures.sum_columns("arrived", "aged"))
        .withColumn("known", cumulative_reported)
        .withColumn(
            "completeness",
            F.product(inverse_development_factor).over(older_ages_window),
        )
        .selectExpr("age", "aged", "coalesce(completeness, 1) AS completeness")
    )
