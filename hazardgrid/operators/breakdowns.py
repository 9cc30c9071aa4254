"""Accident breakdowns by condition and cause."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.functions import double, measures, scoring
from hazardgrid.joins import spread
from hazardgrid.runtime import materialize_with_metrics

RULE_FIELDS = (
    "collision_type",
    "lighting",
    "protection",
    "road_surface",
    "road_type",
    "signal_type",
    "vehicle_type",
    "weather",
)

_CUBE_DIMENSIONS = ["city", "daypart", "weather", "road_type"]
_FATAL_COUNT_COLUMNS = ["accidents", "fatal_accidents"]
_MATRIX_BLOCKS = 64


def condition_cube(accidents: DataFrame) -> DataFrame:
    """Build a cube of accident totals over city, daypart, weather and road type.

    ``rolled_up`` is the grouping ID, with bits 8, 4, 2 and 1 set when the respective dimension is
    rolled up. It distinguishes subtotals from null values. The input is pre-aggregated to the
    finest grain before cubing.
    """
    return (
        accidents.withColumn("daypart", scoring.daypart("hour"))
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(*measures.casualty_totals(), *measures.speed_limit_partials())
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *measures.sum_columns("accidents", "deaths", "injuries"),
            measures.merge_avg_speed_limit(),
        )
        .select(
            "rolled_up",
            *_CUBE_DIMENSIONS,
            "accidents",
            "deaths",
            "injuries",
            "avg_speed_limit",
        )
    )


def city_cause_lift(accidents: DataFrame) -> DataFrame:
    """Build the city-by-cause contingency table with lift and expected counts under independence.

    Unobserved pairs are included. Pairs are generated by a blocked cross join of the marginal
    totals, so the cost scales with the output size rather than the number of accidents.
    """
    observed, metrics = materialize_with_metrics(
        accidents.groupBy("city", "cause").agg(*measures.casualty_totals()).dropna(),
        accidents="sum(accidents)",
    )
    city_totals = (
        observed.groupBy("city")
        .agg(F.sum("accidents").cast("double").alias("in_city"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(_MATRIX_BLOCKS - 1))))
    )
    cause_totals = (
        observed.groupBy("cause")
        .agg(F.sum("accidents").alias("of_cause"))
        .withColumn("block", F.pmod(F.hash("cause"), F.lit(_MATRIX_BLOCKS)))
    )
    return (
        city_totals.join(cause_totals, "block")
        .join(observed, ["city", "cause"], "left")
        .fillna(0, ["accidents", "deaths"])
        .withColumn(
            "expected",
            F.col("in_city") * F.col("of_cause") / F.lit(metrics["accidents"]),
        )
        .withColumn("lift", F.col("accidents") / F.col("expected"))
        .select("city", "cause", "accidents", "deaths", "expected", "lift")
    )


def fatal_condition_rules(
    accidents: DataFrame,
    fields: Sequence[str] = RULE_FIELDS,
    min_support: Fraction = Fraction(2, 1000),
    min_lift: Fraction = Fraction(2),
    min_fatal: int = 2,
) -> DataFrame:
    """Find frequent itemsets of conditions with a high lift for fatal accidents.

    Accidents with identical conditions are pre-aggregated. The support and lift thresholds are
    fractions, so comparisons are exact.
    """
    combinations, metrics = materialize_with_metrics(
        accidents.groupBy(*fields).agg(*measures.fatal_counts()),
        accidents="greatest(sum(accidents), 1)",
        fatal_accidents="greatest(sum(fatal_accidents), 1)",
    )
    overall_fatal_rate = Fraction(metrics["fatal_accidents"], metrics["accidents"])
    min_fatal_rate = min_lift * overall_fatal_rate
    items = F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}="), name) for name in fields))
    )
    return (
        _count_itemsets(combinations, fields)
        .filter(f"accidents >= {math.ceil(min_support * metrics['accidents'])}")
        .filter(f"fatal_accidents >= {min_fatal}")
        .filter(
            f"fatal_accidents * {min_fatal_rate.denominator}BD >= accidents * {min_fatal_rate.numerator}BD"
        )
        .withColumn("items", items)
        .filter("size(items) > 0")
        .selectExpr(
            "array_join(items, ' & ') AS conditions",
            "size(items) AS item_count",
            *_FATAL_COUNT_COLUMNS,
            f"fatal_accidents / accidents / {double(overall_fatal_rate)} AS lift",
        )
    )


def _count_itemsets(combinations: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Aggregate counts for every itemset of field values, with null for omitted fields.

    Expanding half of the fields at a time and aggregating in between produces far fewer
    intermediate rows than generating the full power set of each combination.
    """
    itemsets = combinations
    for field_group in (fields[::2], fields[1::2]):
        itemsets = spread(itemsets, *fields)
        for name in field_group:
            explode_with_null = (
                f"explode(if({name} IS NULL, array({name}), array({name}, NULL)))"
            )
            itemsets = itemsets.withColumn(name, F.expr(explode_with_null))
        itemsets = itemsets.groupBy(*fields).agg(
            *measures.sum_columns(*_FATAL_COUNT_COLUMNS)
        )
    return itemsets
