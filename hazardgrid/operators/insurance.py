"""Location risk for motor insurance policies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.config import DEFAULT_RADIUS_KM
from hazardgrid.functions import clock, geo, measures, scoring
from hazardgrid.joins import join_large
from hazardgrid.operators.cell_index import CellIndex
from hazardgrid.operators.cleaning import filter_bounds, filter_timestamped
from hazardgrid.operators.grid import NEIGHBOUR_POSITION, explode_neighbours_within
from hazardgrid.operators.proximity import with_risk_level
from hazardgrid.operators.ranking import log_bucket, sum_between, with_rank_stats
from hazardgrid.runtime import materialize

_PRIOR_TOTAL_COLUMNS = ["prior_accidents", "prior_raw_score"]


def covered_days() -> Column:
    """Return the length of a policy's term in days. The end date is exclusive."""
    return F.datediff("end_date", "start_date")


def policy_risk_rating(
    policies: DataFrame,
    accidents: DataFrame,
    radius_km: float = DEFAULT_RADIUS_KM,
    lookback_days: int = 90,
) -> DataFrame:
    """Score and rank each policy by nearby accidents in the ``lookback_days`` before its start.

    ``insurer_percentile`` is the percentage of the insurer's in-area policies with a lower raw
    score. Policies outside the service area get nulls. Policies are joined to rolling totals per
    cell and day rather than to individual accidents.
    """
    policy_keys = ["policy_id", "insurer"]
    policy_cells = explode_neighbours_within(
        filter_bounds(policies), radius_km, geo.ROW_POSITION
    ).select(
        *policy_keys,
        geo.cell_id(NEIGHBOUR_POSITION).alias("cell"),
        F.unix_date("start_date").alias("day")
    )
    totals = _compute_prior_totals(
        policy_cells.select("cell", "day"), accidents, lookback_days
    )
    matched = join_large(policy_cells, totals, ["cell", "day"]).select(
        *policy_keys, *_PRIOR_TOTAL_COLUMNS
    )
    defaults = policies.select(
        *policy_keys,
        *(F.when(geo.in_box(), 0).alias(name) for name in _PRIOR_TOTAL_COLUMNS)
    )
    policy_totals = materialize(
        defaults.union(matched)
        .groupBy(*policy_keys)
        .agg(*(F.sum(name).alias(name) for name in _PRIOR_TOTAL_COLUMNS))
    )
    ranked = with_rank_stats(
        policy_totals, "prior_raw_score", log_bucket("prior_raw_score"), by=["insurer"]
    )
    percentile = "100 * rows_below / rows_total AS insurer_percentile"
    return ranked.selectExpr(*policy_keys, *_PRIOR_TOTAL_COLUMNS, percentile)


def portfolio_exposure(policies: DataFrame, index: CellIndex) -> DataFrame:
    """Aggregate policies, covered days and earned premium by insurer, calendar month and risk level.

    Policies with the same term are pre-aggregated before the term is exploded into months.
    """
    term_keys = ["insurer", "start_date", "end_date"]
    months = clock.month_starts("start_date", "date_sub(end_date, 1)")
    overlap_days = F.expr(
        "datediff(least(end_date, add_months(month_start, 1)), greatest(start_date, month_start))"
    )
    return (
        policies.filter(covered_days() > 0)
        .select("policy_id", *geo.ROW_POSITION, *term_keys, "premium")
        .transform(with_risk_level, "policy_id", index)
        .groupBy(*term_keys, "risk_level")
        .agg(
            F.expr("count(*) AS policies"),
            F.expr("sum(coalesce(premium, 0D)) AS premium"),
        )
        .withColumn("month_start", F.explode(months))
        .groupBy("insurer", "month_start", "risk_level")
        .agg(
            F.sum("policies").alias("policies"),
            F.sum(F.col("policies") * overlap_days).alias("covered_days"),
            F.sum(F.col("premium") * overlap_days / covered_days()).alias(
                "earned_premium"
            ),
        )
    )


def _compute_prior_totals(
    lookup_keys: DataFrame, accidents: DataFrame, lookback_days: int
) -> DataFrame:
    """Sum accidents and raw scores over the ``lookback_days`` before each (``cell``, ``day``) key.

    Keys with no accidents in that window are omitted.
    """
    accident_scores = filter_timestamped(accidents).select(
        geo.cell_id().alias("cell"),
        F.unix_date(clock.to_date("occurred_at")).alias("day"),
        F.lit(1).alias("prior_accidents"),
        scoring.accident_raw_score().alias("prior_raw_score"),
    )
    cell_window = Window.partitionBy("cell").orderBy("day")
    return (
        lookup_keys.withColumn("is_wanted", F.lit(True))
        .unionByName(accident_scores, allowMissingColumns=True)
        .groupBy("cell", "day")
        .agg(
            *measures.sum_columns(*_PRIOR_TOTAL_COLUMNS),
            F.max("is_wanted").alias("is_wanted")
        )
        .withColumns(
            {
                name: sum_between(name, cell_window, -lookback_days, -1)
                for name in _PRIOR_TOTAL_COLUMNS
            }
        )
        .filter("is_wanted AND prior_accidents > 0")
    )
