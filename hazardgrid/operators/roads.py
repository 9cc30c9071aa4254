"""Risk statistics and black spots for named roads.

The data is skewed: one trunk road can account for a large share of all accidents. Windows over
accidents are therefore partitioned by week or by section as well as by road.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import clock, measures
from hazardgrid.operators.cleaning import filter_timestamped
from hazardgrid.operators.ranking import sum_between
from hazardgrid.runtime import materialize
from hazardgrid.schemas import CELL_KEYS

_WEEK_SECONDS = 7 * clock.DAY
_KILOMETRE_POST_PATTERN = r"^[0-9]{1,6}(\.[0-9]{1,6})?\z"
MILLIMETRES_PER_KM = 1_000_000
_STRETCHES_PER_SECTION = 4
_STRETCH_TOTAL_COLUMNS = ["accidents", "deaths", "risk_score_raw"]


def road_stats(accidents: DataFrame) -> DataFrame:
    """Compute each road's totals, cell count, and median and longest time between accidents."""
    road_accidents = _filter_named_roads(accidents)
    road_totals = road_accidents.groupBy("road_name").agg(
        F.count("*").alias("accidents"),
        measures.total_raw_score(),
        F.count_distinct(*CELL_KEYS).alias("cells"),
    )
    # Distinct gaps sum to at most the time range covered, so a year has fewer than 8,000 of them.
    gap_stats = (
        _compute_time_gaps(filter_timestamped(road_accidents))
        .groupBy("road_name", "gap")
        .agg(*measures.sum_columns("times"))
        .groupBy("road_name")
        .agg(
            F.percentile("gap", 0.5, F.col("times")).alias("median_gap_seconds"),
            F.max("gap").alias("longest_gap_seconds"),
        )
    )
    return road_totals.join(gap_stats, "road_name", "left")


def road_black_spots(
    accidents: DataFrame, length_km: float = 0.5, min_accidents: int = 3
) -> DataFrame:
    """Find the road stretches that outrank every overlapping candidate stretch.

    A stretch starts at an accident's kilometre post and is a candidate if it has at least
    ``min_accidents`` accidents. Candidates are ranked by highest raw score, then earliest start.
    """
    length_mm = round(length_km * MILLIMETRES_PER_KM)
    start = F.col("start")
    candidates = materialize(
        _aggregate_stretches(with_kilometre_post(accidents), length_mm)
        .filter(F.col("accidents") >= min_accidents)
        .withColumn("block", F.floor(start / length_mm))
    )
    # Stretches that start in the same block all overlap, so only the top-ranked one can qualify.
    # It then only needs comparing with candidates that start in the two adjacent blocks.
    rank_key = F.struct("risk_score_raw", (-start).alias("earliness"))
    top_per_block = (
        candidates.groupBy("road_name", "block")
        .agg(F.max_by(F.struct(start, *_STRETCH_TOTAL_COLUMNS), rank_key).alias("best"))
        .select("road_name", "block", "best.*")
    )
    adjacent_candidates = candidates.select(
        F.col("road_name").alias("rival_road"),
        F.explode(F.array(F.col("block") - 1, F.col("block") + 1)).alias(
            "challenged_block"
        ),
        start.alias("rival_start"),
        rank_key.alias("rival_strength"),
    )
    is_outranked = (
        (F.col("road_name") == F.col("rival_road"))
        & (F.col("block") == F.col("challenged_block"))
        & (F.abs(F.col("rival_start") - start) < length_mm)
        & (F.col("rival_strength") > rank_key)
    )
    return top_per_block.join(adjacent_candidates, is_outranked, "left_anti").select(
        "road_name",
        (start / MILLIMETRES_PER_KM).alias("start_km"),
        *_STRETCH_TOTAL_COLUMNS,
    )


def with_kilometre_post(accidents: DataFrame) -> DataFrame:
    """Keep accidents on named roads with a valid ``road_km``, and add it as ``post`` in millimetres."""
    road_km = F.col("road_km")
    post_mm = (road_km.try_cast("decimal(12,6)") * MILLIMETRES_PER_KM).cast("long")
    return (
        _filter_named_roads(accidents)
        .filter(road_km.rlike(_KILOMETRE_POST_PATTERN))
        .withColumn("post", post_mm)
    )


def _filter_named_roads(accidents: DataFrame) -> DataFrame:
    return accidents.filter(F.col("road_name") != "")


def _compute_time_gaps(accidents: DataFrame) -> DataFrame:
    """Compute the ``gap`` in seconds between consecutive accidents per road, with frequency ``times``."""
    second = F.col("second")
    week_window = Window.partitionBy("road_name", "week").orderBy(second)
    counts_by_second = materialize(
        accidents.groupBy(
            "road_name", clock.epoch_second("occurred_at").alias("second")
        )
        .count()
        .withColumn("week", F.floor(second / _WEEK_SECONDS))
    )
    week_bounds = counts_by_second.groupBy("road_name", "week").agg(
        F.min(second).alias("first"), F.max(second).alias("last")
    )
    previous_week_last = F.lag("last").over(
        Window.partitionBy("road_name").orderBy("week")
    )

    def select_gaps(df: DataFrame, gap: Column, frequency: Column) -> DataFrame:
        return df.select("road_name", gap.alias("gap"), frequency.alias("times"))

    return (
        select_gaps(
            counts_by_second.filter(F.col("count") > 1), F.lit(0), F.col("count") - 1
        )
        .union(
            select_gaps(
                counts_by_second, second - F.lag(second).over(week_window), F.lit(1)
            )
        )
        .union(select_gaps(week_bounds, F.col("first") - previous_week_last, F.lit(1)))
        .filter(F.col("gap").isNotNull())
    )


def _aggregate_stretches(accidents: DataFrame, length_mm: int) -> DataFrame:
    """Aggregate totals over the ``length_mm`` stretch from each distinct post, given as ``start``."""
    start = F.col("start")
    section_length = _STRETCHES_PER_SECTION * length_mm
    own_section = F.floor(start / section_length)
    # Replicate a post into the previous section if stretches starting there can include it.
    sections = F.sequence(
        F.floor((start - length_mm + 1) / section_length), own_section
    )
    section_window = Window.partitionBy("road_name", "section").orderBy(start)
    return (
        accidents.groupBy("road_name", F.col("post").alias("start"))
        .agg(*measures.casualty_totals(), measures.total_raw_score())
        .withColumn("section", F.explode(sections))
        .withColumns(
            {
                name: sum_between(name, section_window, 0, length_mm - 1)
                for name in _STRETCH_TOTAL_COLUMNS
            }
        )
        .filter(F.col("section") == own_section)
        .select("road_name", start, *_STRETCH_TOTAL_COLUMNS)
    )
