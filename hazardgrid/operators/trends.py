"""Time-series analysis of accident risk.

Accidents are pre-aggregated by day or month, so window sizes do not grow with the number of
accidents, even for heavily skewed cities or cells.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import clock, measures, scoring
from hazardgrid.operators.cleaning import filter_valid_months, filter_timestamped
from hazardgrid.operators.grid import (
    SCORE_COLUMNS,
    cell_totals,
    classify_risk,
    normalize_score,
    score_cells,
    with_max_value,
    score_desc_order,
)
from hazardgrid.operators.surfaces import classify_z_score
from hazardgrid.runtime import materialize
from hazardgrid.schemas import CELL_KEYS

MONTHS = range(1, 13)
VALUATION_DATE = datetime.date(2025, 12, 31)

_BASELINE_DAYS = 28


def monthly_risk_grids(monthly_totals: DataFrame) -> DataFrame:
    """Score cell totals per ``month`` and add each cell's risk level from the previous month."""
    month = F.col("month")
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy(month)
    previous_level = F.when(
        F.lag(month).over(cell_window) == month - 1,
        F.lag("risk_level").over(cell_window),
    ).when(month > MONTHS[0], scoring.NO_DATA)
    return score_cells(monthly_totals, by=["month"]).select(
        month,
        *CELL_KEYS,
        "total_accidents",
        *SCORE_COLUMNS,
        previous_level.alias("previous_level"),
    )


def count_level_transitions(accidents: DataFrame) -> DataFrame:
    """Count month-over-month risk level transitions across all cells.

    ``share`` is the fraction of all transitions with the same ``from_level`` and indicates how
    stable a monthly rating is. Cells with accidents in neither month are excluded.
    """
    stack_levels_sql = "stack(2, month, NULL, risk_level, month + 1, risk_level, NULL)"
    transition_keys = ["from_level", "to_level"]
    return (
        score_cells(
            cell_totals(filter_valid_months(accidents), by=["month"]), by=["month"]
        )
        .selectExpr(*CELL_KEYS, f"{stack_levels_sql} AS (month, from_level, to_level)")
        .filter(F.col("month").between(MONTHS[1], MONTHS[-1]))
        .groupBy(*CELL_KEYS, "month")
        .agg(*(F.max(level).alias(level) for level in transition_keys))
        .fillna(scoring.NO_DATA)
        .groupBy(*transition_keys)
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_level")),
        )
    )


def cell_level_history(accidents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell's risk level from simulated monthly snapshots.

    Each snapshot is dated the first of a month and includes all records received before that date.
    ``valid_to`` is the next snapshot with a different level, or null for the current period.
    """
    snapshot = F.col("snapshot")
    first_snapshot = F.add_months(F.trunc(clock.to_date("received_at"), "month"), 1)
    monthly_increments = materialize(
        accidents.groupBy(*CELL_KEYS, first_snapshot.alias("snapshot")).agg(
            measures.total_raw_score()
        )
    )
    # Skip months with no new records in any cell, since no risk level can change.
    snapshots = monthly_increments.agg(F.collect_set(snapshot)).scalar()
    forward_fill_sql = (
        "filter(snapshots, day -> day >= snapshot AND (day < next OR next IS NULL))"
    )
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy(snapshot)
    grids = (
        monthly_increments.withColumn(
            "risk_score_raw", F.sum("risk_score_raw").over(cell_window)
        )
        .withColumns(
            {"next": F.lead(snapshot).over(cell_window), "snapshots": snapshots}
        )
        .selectExpr(
            *CELL_KEYS, "risk_score_raw", f"explode({forward_fill_sql}) AS snapshot"
        )
        .transform(normalize_score, ["snapshot"])
        .transform(classify_risk)
    )
    return (
        grids.withColumn("level_before", F.lag("risk_level").over(cell_window))
        .filter(~F.col("risk_level").eqNullSafe(F.col("level_before")))
        .select(
            *CELL_KEYS,
            snapshot.alias("valid_from"),
            F.lead(snapshot).over(cell_window).alias("valid_to"),
            "risk_level",
            F.col("risk_score").alias("first_risk_score"),
        )
    )


def emerging_hotspots(accidents: DataFrame) -> DataFrame:
    """Run the tie-corrected Mann-Kendall trend test on each cell's twelve monthly counts."""
    n = len(MONTHS)
    monthly_counts_sql = ", ".join(f"count_if(month = {month})" for month in MONTHS)
    s_statistic_sql = f"""
        aggregate(sequence(1, {n - 1}), 0, (total, later) -> aggregate(
            slice(series, 1, later), total, (sum, count) -> sum + int(sign(series[later] - count))
        ))"""
    # Each group of t tied counts reduces the variance numerator by t(t - 1)(2t + 5), so each
    # member of the group contributes (t - 1)(2t + 5).
    tie_correction_sql = """
        aggregate(
            transform(series, count -> size(filter(series, other -> other = count))),
            0, (total, tied) -> total + (tied - 1) * (2 * tied + 5)
        )"""
    variance_sql = f"({n * (n - 1) * (2 * n + 5)} - {tie_correction_sql}) / 18"
    z_score_sql = (
        f"coalesce(try_divide(trend_s - sign(trend_s), sqrt({variance_sql})), 0)"
    )
    return (
        filter_valid_months(accidents)
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("accidents"),
            F.expr(f"array({monthly_counts_sql}) AS series"),
        )
        .withColumn("trend_s", F.expr(s_statistic_sql))
        .withColumn("z_score", F.expr(z_score_sql))
        .withColumn(
            "trend", classify_z_score(F.col("z_score"), "rising", "falling", "steady")
        )
        .drop("series")
    )


def hotspot_backtest(
    accidents: DataFrame, top_n_values: Sequence[int] = (10, 20, 100)
) -> DataFrame:
    """Count each month's accidents and deaths in the ``top_n`` cells ranked on prior months."""
    month = F.col("month")
    source_month = F.col("source_month")
    actuals = {
        name: F.when(source_month == month, F.col(name))
        for name in ("accidents", "deaths")
    }
    rank_window = Window.partitionBy(month).orderBy(*score_desc_order("prior_raw"))
    ranked_cells = (
        filter_valid_months(accidents)
        .groupBy(*CELL_KEYS, month.alias("source_month"))
        .agg(*measures.casualty_totals(), measures.total_raw_score())
        .withColumn("month", F.explode(F.sequence(source_month, F.lit(MONTHS[-1]))))
        .groupBy(month, *CELL_KEYS)
        .agg(
            F.sum(F.when(source_month < month, F.col("risk_score_raw"))).alias(
                "prior_raw"
            ),
            *(
                measures.sum_or_zero(value).alias(name)
                for name, value in actuals.items()
            ),
        )
        .withColumn("place", F.row_number().over(rank_window))
    )
    top_n = F.explode(F.lit(list(top_n_values)))
    is_hotspot = F.col("prior_raw").isNotNull() & (F.col("place") <= F.col("top_n"))
    results = (
        ranked_cells.withColumn("top_n", top_n)
        .groupBy(month, "top_n")
        .agg(
            F.count_if(is_hotspot).alias("hotspot_cells"),
            *measures.sum_columns(*actuals),
            *(
                measures.sum_or_zero(F.when(is_hotspot, F.col(n))).alias(f"caught_{n}")
                for n in actuals
            ),
        )
    )
    test_months = accidents.sparkSession.range(MONTHS[1], MONTHS.stop, numPartitions=1)
    return (
        test_months.select(F.col("id").cast("int").alias("month"), top_n.alias("top_n"))
        .join(results, ["month", "top_n"], "left")
        .fillna(0)
        .withColumn("caught_share", F.try_divide("caught_accidents", "accidents"))
    )


def recency_weighted_risk(
    accidents: DataFrame,
    valuation_date: datetime.date = VALUATION_DATE,
    half_life_days: float = 90,
) -> DataFrame:
    """Score cells with exponential decay, halving an accident's weight every ``half_life_days``."""
    day = clock.to_date("occurred_at")
    age_days = F.datediff(F.lit(valuation_date), day)
    cells = (
        filter_timestamped(accidents)
        .filter(age_days >= 0)
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("accidents"),
            F.max(day).alias("last_accident_date"),
            F.sum(
                scoring.accident_raw_score() * F.pow(0.5, age_days / half_life_days)
            ).alias("weighted_raw"),
        )
    )
    score = scoring.percent_of("weighted_raw", "largest")
    return (
        with_max_value(cells, "weighted_raw")
        .withColumn("weighted_score", score)
        .drop("largest")
    )


def city_daily_spikes(
    accidents: DataFrame, min_accidents: int = 5, min_z_score: float = 3
) -> DataFrame:
    """Build zero-filled daily counts per city and flag spikes against the previous four weeks."""
    day, count = F.col("day"), F.col("accidents")
    city_window = Window.partitionBy("city").orderBy(day)
    days_until_next = F.coalesce(
        F.datediff(F.lead(day).over(city_window), day), F.lit(1)
    )
    daily_counts = (
        filter_timestamped(accidents.filter(F.col("city").isNotNull()))
        .groupBy("city", clock.to_date("occurred_at").alias("day"))
        .agg(F.count("*").alias("accidents"))
        .withColumn("span", days_until_next)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "city",
            F.date_add(day, "offset").alias("day"),
            F.when(F.col("offset") == 0, count).otherwise(0).alias("accidents"),
        )
    )
    baseline_window = city_window.rowsBetween(-_BASELINE_DAYS, -1)
    baseline = F.when(
        F.count("*").over(baseline_window) == _BASELINE_DAYS,
        F.avg(count).over(baseline_window),
    )
    is_outlier = F.coalesce(F.round("z_score", 6) > min_z_score, F.lit(False))
    return daily_counts.withColumns(
        {
            "week_total": F.sum(count).over(city_window.rowsBetween(-6, 0)),
            "baseline": baseline,
            "z_score": F.try_divide(
                count - baseline, F.stddev_pop(count).over(baseline_window)
            ),
        }
    ).withColumn("spike", (count >= min_accidents) & is_outlier)
