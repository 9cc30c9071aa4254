"""Sketches, sampling and uncertainty estimates."""

import math
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import clock, measures, scoring
from hazardgrid.joins import broadcast_if_small, materialize_lookup, spread
from hazardgrid.operators.cleaning import filter_valid_months, filter_timestamped
from hazardgrid.operators.kernels import find_heavy_hitters, poisson_bootstrap
from hazardgrid.runtime import materialize, materialize_with_metrics
from hazardgrid.schemas import CELL_KEYS

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def estimate_report_delays(accidents: DataFrame) -> DataFrame:
    """Estimate reporting delay quantiles in hours per city, with a rank error of at most 0.02%."""
    delay_hours = clock.seconds_between("occurred_at", "received_at") / clock.HOUR
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    return (
        filter_timestamped(accidents)
        .groupBy("city")
        .agg(
            F.count("*").alias("accidents"),
            *measures.approx_quantiles(delay_hours, quantiles, accuracy=5000),
        )
    )


def estimate_distinct_places(accidents: DataFrame) -> DataFrame:
    """Estimate the number of distinct accident places per city and month, per city, and overall.

    One HyperLogLog sketch is built per city and month. Rollup rows have null in the rolled-up
    columns and merge those sketches to avoid rescanning the input. The grand total row is always
    returned.
    """
    sketch = F.expr(f"hll_sketch_agg(nullif(place_text, ''), {_SKETCH_BITS}) AS sketch")
    sketches = materialize(
        filter_valid_months(accidents.where("city IS NOT NULL"))
        .groupBy("city", "month")
        .agg(F.count("*").alias("accidents"), sketch)
    )
    distinct_places = F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS places")
    aggregates = [*measures.sum_columns("accidents"), distinct_places]
    by_city = sketches.groupingSets([["city", "month"], ["city"]], "city", "month").agg(
        *aggregates
    )
    return by_city.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)


def find_frequent_places(
    accidents: DataFrame, min_share: Fraction = Fraction(5, 10_000)
) -> DataFrame:
    """Find places that account for at least ``min_share`` of accidents with a non-empty place.

    Counts are exact, and rare places are never shuffled. Each task builds a heavy-hitters sketch
    of place hashes; merged, these underestimate any place's share by less than ``min_share / 2``.
    A second pass counts only the candidates whose estimated share is at least ``min_share / 2``.
    """
    places = accidents.where("place_text != ''").select("place_text")
    place_hash = F.xxhash64("place_text").alias("digest")
    sketch_size = math.ceil(2 / min_share)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, row_count = find_heavy_hitters(
            (batch[0].to_numpy() for batch in batches), sketch_size
        )
        yield pa.record_batch({"digest": hashes, "count": counts})
        yield pa.record_batch({"digest": pa.nulls(1, pa.int64()), "count": [row_count]})

    # The row with a null digest holds the total accident count.
    counters, metrics = materialize_with_metrics(
        places.select(place_hash)
        .mapInArrow(sketch_partition, "digest long, count long")
        .groupBy("digest")
        .agg(*measures.sum_columns("count"))
        .orderBy(F.desc("count"))
        .limit(sketch_size + 1),
        accidents="coalesce(max(count), 0)",
    )
    min_count = min_share * metrics["accidents"]
    candidates = counters.where(F.col("count") >= math.ceil(min_count / 2))
    return (
        places.select("*", place_hash)
        .join(broadcast_if_small(candidates, sketch_size + 1), "digest", "left_semi")
        .groupBy("place_text")
        .agg(F.count("*").alias("accidents"))
        .where(F.col("accidents") >= math.ceil(min_count))
    )


def draw_audit_sample(
    accidents: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of ``sample_size`` accidents per city and outcome, with weights.

    Each stratum keeps the rows with the lowest seeded hash of their record id, so the sample does
    not depend on row order. A hash threshold limits the sort to a few times ``sample_size`` rows
    per stratum; the probability that it leaves too few is below 1 in 10**30.
    """
    stratum = F.struct("city", scoring.is_fatal().alias("fatal"))
    population = materialize(accidents.select("record_id", stratum.alias("stratum")))
    stratum_sizes = materialize_lookup(
        population.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    )
    rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy("ticket", "record_id")
    )
    weight = f"stratum_size / least(stratum_size, {sample_size}) AS weight"
    return (
        population.join(stratum_sizes, "stratum")
        .withColumn(
            "ticket", F.expr(f"xxhash64({seed}, record_id) / pow(2, 64) + 0.5D")
        )
        .where(f"ticket * stratum_size <= {2 * sample_size + 100}")
        .withColumn("place", rank)
        .where(F.col("place") <= sample_size)
        .selectExpr("record_id", "stratum.*", "stratum_size", weight)
    )


def bootstrap_cell_score_intervals(
    accidents: DataFrame,
    confidence_level: float = 0.9,
    replicates: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute a Poisson bootstrap interval (``raw_low``, ``raw_high``) for each cell's raw score.

    Accidents with the same score are resampled together, since a sum of Poisson counts is also
    Poisson. The cost per cell scales with its number of distinct scores, not its accident count.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    @F.pandas_udf("array<double>")
    def compute_interval(scores: pd.Series, counts: pd.Series) -> pd.Series:
        histograms = zip(scores, counts)
        return pd.Series(
            [
                poisson_bootstrap(*histogram, quantiles, replicates, seed)
                for histogram in histograms
            ]
        )

    cells = (
        accidents.groupBy(*CELL_KEYS, scoring.accident_raw_score().alias("harm"))
        .count()
        .transform(spread, *CELL_KEYS)
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("count").alias("total_accidents"),
            F.sum(F.col("harm") * F.col("count")).alias("risk_score_raw"),
            F.sort_array(F.collect_list(F.struct("harm", "count"))).alias("histogram"),
        )
    )
    bounds = F.col("bounds")
    return (
        cells.withColumn(
            "bounds", compute_interval("histogram.harm", "histogram.count")
        )
        .withColumns({"raw_low": bounds[0], "raw_high": bounds[1]})
        .drop("histogram", "bounds")
    )


def estimate_smoothed_fatal_rates(accidents: DataFrame) -> DataFrame:
    """Shrink each cell's fatal rate towards the overall rate, more strongly for low-count cells.

    Uses Marshall's empirical Bayes estimator with a method-of-moments between-cell variance.
    """
    cells = materialize(accidents.groupBy(*CELL_KEYS).agg(*measures.fatal_counts()))
    count = F.col("accidents")
    cell_rate = F.col("fatal_accidents") / F.col("accidents")
    overall_rate = F.lit(
        cells.agg(F.sum("fatal_accidents") / F.sum(count)).first()[0] or 0.0
    )
    observed_variance = F.sum(count * F.pow(cell_rate - overall_rate, 2)) / F.sum(count)
    prior_variance = cells.agg(
        F.greatest(observed_variance - overall_rate / F.avg(count), F.lit(0.0))
    ).first()[0]
    credibility = (
        prior_variance / (prior_variance + overall_rate / count)
        if prior_variance
        else F.lit(0.0)
    )
    return cells.withColumns(
        {
            "credibility": credibility,
            "fatal_rate": overall_rate + credibility * (cell_rate - overall_rate),
        }
    )
