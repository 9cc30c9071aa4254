"""Tests comparing sketches, samples and bootstrap intervals with exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hazardgrid.operators import estimates
from hazardgrid.plans import fleets, inputs, statistics
from tests.support import fetch_sql_rows, collect_tuples


@pytest.fixture(scope="module", params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def accidents(data_dir):
    return fetch_sql_rows(data_dir, "accidents")


def assert_quantile(estimate, values, probability, error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (probability + error) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (probability - error) * len(
        values
    )


def test_report_delay_quantiles_are_within_rank_error(spark, data_dir, accidents):
    delays = defaultdict(list)
    for row in accidents:
        if row["occurred_at"]:
            delay = row["received_at"] - row["occurred_at"]
            delays[row["city"]].append(delay.total_seconds() / 3600)
    actual = collect_tuples(statistics.approx_report_delays(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        city: len(delays[city]) for city in delays
    }
    for city, _, *quantiles in actual:
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(estimate, delays[city], probability, error=0.002)


def test_cell_speed_quantiles_are_within_rank_error(spark, data_dir):
    speeds = defaultdict(list)
    for fix in fetch_sql_rows(data_dir, "fixes"):
        if 0 < (fix["speed_kmh"] or 0) <= 200:
            speeds[fix["grid_lat"], fix["grid_lng"]].append(fix["speed_kmh"])
    grid = {
        (row["grid_lat"], row["grid_lng"]): row
        for row in fetch_sql_rows(data_dir, "risk_grid")
    }
    actual = fleets.approx_cell_speeds(spark, data_dir).collect()
    assert {row[:2]: row.moving_fixes for row in actual} == {
        cell: len(speeds[cell]) for cell in speeds
    }
    for row in actual:
        assert row.risk_score == grid.get(row[:2], {}).get("risk_score")
        assert_quantile(row.p50_speed, speeds[row[:2]], 0.5, error=0.01)
        assert_quantile(row.p85_speed, speeds[row[:2]], 0.85, error=0.01)


def test_distinct_place_counts_are_within_tolerance(spark, data_dir, accidents):
    places = defaultdict(list)
    for row in accidents:
        if row["city"] and row["month"] in range(1, 13):
            for key in ((row["city"], row["month"]), (row["city"], None), (None, None)):
                places[key].append(row["place_text"])
    actual = statistics.approx_distinct_places(spark, data_dir).collect()
    assert {row[:2]: row.accidents for row in actual} == {
        key: len(places[key]) for key in places
    }
    for row in actual:
        assert row.places == pytest.approx(
            len(set(filter(None, places[row[:2]]))), rel=0.05, abs=2
        )


def test_distinct_place_counts_are_zero_for_empty_input(spark, empty_dir):
    assert collect_tuples(statistics.approx_distinct_places(spark, empty_dir)) == [
        (None, None, 0, 0)
    ]


def test_audit_sample_is_stratified_and_deterministic(spark, data_dir, accidents):
    strata = defaultdict(dict)
    sampled = defaultdict(list)
    for row in accidents:
        strata[row["city"], row["deaths"] > 0][row["record_id"]] = row[
            "month"
        ] in range(1, 7)
    sample_rows = statistics.audit_sample(spark, data_dir).collect()
    assert len({row.record_id for row in sample_rows}) == len(sample_rows)
    for row in sample_rows:
        stratum = strata[row.city, row.fatal]
        assert (row.stratum_size, row.weight) == (
            len(stratum),
            max(1, len(stratum) / 100),
        )
        sampled[row.city, row.fatal].append(stratum[row.record_id])
    for key, stratum in strata.items():
        assert len(sampled[key]) == min(100, len(stratum))
        assert np.mean(sampled[key]) == pytest.approx(
            np.mean(list(stratum.values())), abs=0.25
        )

    repartitioned_df = inputs.accidents(spark, data_dir).repartition(5)
    assert set(estimates.draw_audit_sample(repartitioned_df).collect()) == set(
        sample_rows
    )


def test_score_intervals_match_compound_poisson_distribution(
    spark, data_dir, accidents
):
    harm_counts = defaultdict(Counter)
    for row in accidents:
        harm_counts[row["grid_lat"], row["grid_lng"]][row["harm"]] += 1
    actual = statistics.cell_score_intervals(spark, data_dir).collect()
    assert {row[:2]: row.risk_score_raw for row in actual} == {
        cell: sum(counts.elements()) for cell, counts in harm_counts.items()
    }
    for row in actual:
        rates = np.zeros(2 ** math.ceil(math.log2(16 * row.risk_score_raw)))
        rates[list(harm_counts[row[:2]])] = list(harm_counts[row[:2]].values())
        cdf = np.fft.irfft(np.exp(np.fft.rfft(rates) - rates.sum())).cumsum()
        p01, p12, p88, p99 = (np.argmax(cdf >= q) for q in (0.01, 0.12, 0.88, 0.99))
        assert p01 <= row.raw_low <= p12 and p88 <= row.raw_high <= p99
