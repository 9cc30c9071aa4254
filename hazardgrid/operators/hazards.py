"""Detect temporary hazards: sites with elevated accident counts for days or weeks, e.g. road works.

Uses a space-time permutation scan (Kulldorff et al., 2005). A site's observed accident count in a
period is compared with the count expected from the site's total and the global daily totals.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import clock, double, geo, measures
from hazardgrid.joins import materialize_lookup
from hazardgrid.operators.cleaning import filter_timestamped
from hazardgrid.runtime import materialize_with_metrics

_SITE_KEY = ["row", "column"]
_TILE_KEY = ["tile_row", "tile_column"]
_METRIC_COLUMNS = ["accidents", "expected", "strength"]

# Sites are partitioned by square tile. The target row count per task is independent of input size.
_TILE_CELLS = 8
_ROWS_PER_TASK = 250_000


def passing_hazards(
    accidents: DataFrame,
    resolution: float = 0.001,
    max_days: int = 28,
    min_accidents: int = 5,
    min_strength: float = 8.0,
) -> DataFrame:
    """Return the (site, period) candidates that outrank every overlapping candidate.

    A site is a cell with accidents plus its eight neighbours. A period starts and ends on days with
    an accident at the site. ``strength`` is the log likelihood ratio of observed ``accidents`` versus
    ``expected``. Ties are broken by earliest period, then southernmost site, then westernmost.

    Accidents are pre-aggregated by cell and day, so the cost per site is bounded by the number of
    days. More aggregated rows increase the task count rather than the task size.
    """
    row, column = (geo.cell_number(name, resolution) for name in geo.ROW_POSITION)
    day = F.unix_date(clock.to_date("occurred_at")).alias("day")
    daily_counts, metrics = materialize_with_metrics(
        filter_timestamped(accidents)
        .groupBy(row.alias("row"), column.alias("column"), day)
        .count(),
        accidents="coalesce(sum(count), 1)",
        rows="count(*)",
    )
    expected_expr = (
        f"site_total * double(in_period_anywhere) / {metrics['accidents']} AS expected"
    )
    candidates = (
        _find_candidate_periods(daily_counts, metrics["rows"], max_days, min_accidents)
        .selectExpr("*", expected_expr)
        .selectExpr(
            "*",
            "accidents * ln(accidents / expected) - accidents + expected AS strength",
        )
        .filter(f"accidents > expected AND strength >= {double(min_strength)}")
    )
    return _suppress_non_maxima(candidates).select(
        geo.cell_centre("row", resolution).alias("grid_lat"),
        geo.cell_centre("column", resolution).alias("grid_lng"),
        *(
            F.date_from_unix_date(name).alias(name)
            for name in ("first_day", "last_day")
        ),
        *_METRIC_COLUMNS,
    )


def _around(rows: DataFrame, size: int, cells: int) -> DataFrame:
    """Replicate each row to every site within a radius of ``cells``, flagging originals as ``is_own``.

    ``size`` is the input row count, used to choose the number of partitions. Rows are shuffled to
    the tiles their neighbourhood overlaps before being exploded per site, so a subsequent grouping
    by tile and site needs no further shuffle.
    """
    for tile_col, site_col in zip(_TILE_KEY, _SITE_KEY):
        tile_bounds = (
            F.floor((F.col(site_col) + offset) / _TILE_CELLS)
            for offset in (-cells, cells)
        )
        rows = rows.withColumn(tile_col, F.explode(F.sequence(*tile_bounds)))
    num_partitions = ceil(size * (2 * cells + 1) ** 2 / _ROWS_PER_TASK)
    tile_filters = (
        f"floor({site_col} / {_TILE_CELLS}) = {tile_col}"
        for tile_col, site_col in zip(_TILE_KEY, _SITE_KEY)
    )
    offsets = F.explode(F.sequence(F.lit(-cells), F.lit(cells)))
    neighbour_exprs = {
        "row": "row + north",
        "column": "column + east",
        "is_own": "north = 0 AND east = 0",
    }
    return (
        rows.repartition(
            max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism),
            *_TILE_KEY,
        )
        .withColumn("north", offsets)
        .withColumn("east", offsets)
        .withColumns({name: F.expr(expr) for name, expr in neighbour_exprs.items()})
        .filter(" AND ".join(tile_filters))
    )


def _find_candidate_periods(
    daily_counts: DataFrame, size: int, max_days: int, min_accidents: int
) -> DataFrame:
    """Return each site's periods with at least ``min_accidents``, using differences of running totals."""
    global_totals = daily_counts.groupBy("day").agg(F.sum("count").alias("anywhere"))
    global_totals = global_totals.withColumn(
        "anywhere_so_far", F.sum("anywhere").over(Window.orderBy("day"))
    )
    site_window = Window.partitionBy(*_TILE_KEY, *_SITE_KEY)
    lookahead_window = site_window.orderBy("day").rangeBetween(0, max_days - 1)
    return (
        _around(daily_counts, size, 1)
        .groupBy(*_TILE_KEY, *_SITE_KEY, "day")
        .agg(*measures.sum_columns("count"), F.max("is_own").alias("is_own"))
        .join(materialize_lookup(global_totals), "day")
        .withColumn("so_far", F.sum("count").over(site_window.orderBy("day")))
        .withColumn("site_total", F.sum("count").over(site_window))
        .withColumn("is_own", F.max("is_own").over(site_window))
        .filter(f"is_own AND site_total >= {min_accidents}")
        .withColumn(
            "ends",
            F.expr("collect_list((day, so_far, anywhere_so_far))").over(
                lookahead_window
            ),
        )
        .withColumn("end", F.explode("ends"))
        .selectExpr(
            *_TILE_KEY,
            *_SITE_KEY,
            "site_total",
            "day AS first_day",
            "end.day AS last_day",
            "end.so_far - so_far + count AS accidents",
            "end.anywhere_so_far - anywhere_so_far + anywhere AS in_period_anywhere",
        )
        .filter(F.col("accidents") >= min_accidents)
    )


def _suppress_non_maxima(candidates: DataFrame) -> DataFrame:
    """Keep candidates that rank first on every day of their period among those sharing a cell with them.

    Aggregating by day avoids a pairwise self-join. Among candidates with the same site and start
    day, each is exploded only into the days not covered by a higher-ranked candidate.
    """
    negated_strength = (-F.round("strength", 6)).alias("weakness")
    ranking_struct = F.struct(
        "weakness", "first_day", "last_day", *_SITE_KEY, *_METRIC_COLUMNS
    )

    def select_best_per_day(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*_TILE_KEY, *_SITE_KEY, "day").agg(
            F.min("best").alias("best")
        )

    same_start_window = Window.partitionBy(*_TILE_KEY, *_SITE_KEY, "first_day")
    higher_ranked_window = same_start_window.orderBy(
        "weakness", "last_day"
    ).rowsBetween(Window.unboundedPreceding, -1)
    days = F.explode(F.sequence("leads_from", "last_day")).alias("day")
    daily_best, metrics = materialize_with_metrics(
        candidates.select("*", negated_strength)
        .withColumn(
            "leads_from",
            F.coalesce(F.max("last_day").over(higher_ranked_window) + 1, "first_day"),
        )
        .filter("leads_from <= last_day")
        .select(*_TILE_KEY, *_SITE_KEY, ranking_struct.alias("best"), days)
        .transform(select_best_per_day)
        .drop(*_TILE_KEY),
        rows="count(*)",
    )
    return (
        _around(daily_best, metrics["rows"], 2)
        .transform(select_best_per_day)
        .filter("best.row = row AND best.column = column")
        .groupBy("best")
        .count()
        .filter("count = best.last_day - best.first_day + 1")
        .select("best.*")
    )
