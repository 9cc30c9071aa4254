"""Test bucketed ranks and medians against a full sort of each group."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hazardgrid.operators import ranking
from hazardgrid.runtime import create_small_table
from hazardgrid.schemas import LONG, build_schema
from tests.support import collect_tuples

rng = random.Random(9)
GROUPS = {
    0: [int(rng.expovariate(0.02)) for _ in range(300)],
    1: [5],
    2: [1, 900],
    3: [7, 7, 7, 7],
    4: [1, 1, 8, 8],
}


@pytest.fixture
def rows(spark):
    values = [(group, value) for group, values in GROUPS.items() for value in values]
    return create_small_table(spark, values, build_schema(group=LONG, value=LONG))


def test_rank_stats_count_rows_below_and_above(rows):
    ranked_df = ranking.with_rank_stats(
        rows, "value", ranking.log_bucket("value"), by=["group"]
    )
    assert sorted(
        collect_tuples(ranked_df.select("group", "value", "rows_below", "rows_above"))
    ) == sorted(
        (group, value, sum(v < value for v in values), sum(v > value for v in values))
        for group, values in GROUPS.items()
        for value in values
    )


def test_medians(rows):
    medians_df = ranking.compute_medians(
        rows, "value", F.expr("value DIV 10"), ["group"]
    )
    assert dict(collect_tuples(medians_df)) == {
        group: statistics.median(GROUPS[group]) for group in GROUPS
    }


def test_row_numbers(rows):
    numbered_df = ranking.with_row_number(
        rows.distinct(), ["value", "group"], F.expr("value DIV 10"), "n"
    )
    actual = collect_tuples(numbered_df.orderBy("value", "group"))
    assert [row[-1] for row in actual] == list(range(1, len(actual) + 1))


def test_sum_over_range_window(rows):
    window = Window.partitionBy("group").orderBy("value")
    result_df = rows.withColumn("sum", ranking.sum_between("value", window, -7, -1))
    for group, value, total in result_df.collect():
        assert total == sum(
            other for other in GROUPS[group] if value - 7 <= other < value
        )
