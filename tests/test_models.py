"""Test model accuracy on held-out rows and check that held-out labels never affect predictions."""

import datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest

from hazardgrid.models.evaluation import compute_calibration
from hazardgrid.models.forecast import forecast_cell_accidents
from hazardgrid.models.segments import PROFILE_FEATURES
from hazardgrid.plans import insurers, learning
from hazardgrid.runtime import run_concurrently
from tests.support import (
    assert_same_rows,
    create_data_dir,
    great_circle_km,
    assign_ids,
    record,
    fetch_sql_rows,
    collect_tuples,
)

CELL_KEYS = ["grid_lat", "grid_lng"]


def poisson_deviance(actual, expected):
    return 2 * np.mean(
        actual * np.log(np.maximum(actual, 1e-12) / expected) - actual + expected
    )


def count_connected_regions(raster):
    """Count the 4-connected regions of equal value using flood fill."""
    unvisited = dict(np.ndenumerate(raster))
    region_count = 0
    while unvisited:
        start, value = unvisited.popitem()
        frontier, region_count = [start], region_count + 1
        while frontier:
            y, x = frontier.pop()
            for cell in ((y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)):
                if unvisited.get(cell) == value:
                    del unvisited[cell]
                    frontier.append(cell)
    return region_count


def in_last_quarter(row):
    return row["month_text"] in ("10", "11", "12")


def test_fatality_model_meets_auc_threshold_and_is_calibrated(spark, large_sample_dir):
    scored = learning.fatality_model(spark, large_sample_dir).toPandas()
    num_fatal = scored.fatal.sum()
    num_nonfatal = (~scored.fatal).sum()
    ranks = scored.fatal_probability.rank()[scored.fatal]
    assert (ranks.sum() - num_fatal * (num_fatal + 1) / 2) / (
        num_fatal * num_nonfatal
    ) >= 0.75
    assert scored.fatal_probability.sum() == pytest.approx(num_fatal, rel=0.3)


def test_high_cardinality_feature_does_not_mask_rare_category_in_another(
    spark, tmp_path
):
    common_rows = [
        record(weather=f"spelling {i % 300}", casualty_text=f"死亡{int(i % 31 == 0)}")
        for i in range(9_000)
    ]
    rare_rows = [record(weather=None, vehicle_type="rare", casualty_text="死亡1")] * 25
    holdout_rows = [
        record(month_text="11", vehicle_type=vehicle_type)
        for vehicle_type in ("rare", "unseen")
    ]
    data_dir = create_data_dir(
        tmp_path, party_records=assign_ids([*common_rows, *rare_rows, *holdout_rows])
    )
    rare_prob, unseen_prob = (
        row[-1]
        for row in sorted(collect_tuples(learning.fatality_model(spark, data_dir)))
    )
    assert rare_prob > 0.5 and rare_prob > 3 * unseen_prob


def test_calibration_counts_ties_as_half_and_keeps_them_in_one_band(spark):
    rows = [
        (0.0, False),
        (0.25, False),
        (0.25, True),
        (0.25, False),
        (0.5, False),
        (1.0, True),
    ]
    scored_df = spark.createDataFrame(pd.DataFrame(rows, columns=["p", "died"]))
    expected = [(1, 0.25, 4, 0.75, 1, 0.75), (2, 1.0, 2, 1.5, 1, 0.75)]
    assert_same_rows(
        collect_tuples(compute_calibration(scored_df, "p", "died", bands=2)), expected
    )
    assert (
        compute_calibration(scored_df.where("died"), "p", "died").first().roc_auc
        is None
    )


def test_unreported_estimate_approximates_late_report_count(spark, large_sample_dir):
    cutoff = datetime.datetime(2026, 1, 1)
    timestamped_rows = [
        row
        for row in fetch_sql_rows(large_sample_dir, "accidents")
        if row["occurred_at"]
    ]
    late_count = sum(
        row["occurred_at"] < cutoff <= row["received_at"] for row in timestamped_rows
    )
    estimate = learning.unreported_accidents(spark, large_sample_dir).toPandas()
    assert estimate.still_expected.sum() == pytest.approx(late_count, rel=0.15)


def test_unreported_estimate_covers_long_delays_and_months_without_reports(
    spark, tmp_path
):
    """Two cities each have one accident per day, with reporting delays of 0 and 200 days."""
    days = [
        datetime.datetime(2025, 1, 1) + datetime.timedelta(day) for day in range(365)
    ]
    on_time_rows = [record(when=day) for day in days]
    late_rows = [
        record(
            when=day,
            received_at=day + datetime.timedelta(200),
            police_unit="白沙縣警察局",
        )
        for day in days
    ]
    data_dir = create_data_dir(
        tmp_path, party_records=assign_ids(on_time_rows + late_rows)
    )
    estimate = learning.unreported_accidents(spark, data_dir).toPandas()
    assert len(estimate) == 24 and estimate.still_expected.sum() == pytest.approx(200)
    by_month = estimate.groupby("month_start").still_expected.sum()
    assert by_month.tolist() == pytest.approx([0] * 5 + [16, 31, 31, 30, 31, 30, 31])
    december = estimate.set_index(["city", "month_start"]).loc[
        "白沙縣", datetime.date(2025, 12, 1)
    ]
    assert december.reported == 0 and december.still_expected > 0


def test_cause_prediction_meets_accuracy_threshold(spark, large_sample_dir):
    predictions = learning.cause_prediction(spark, large_sample_dir).toPandas()
    assert (
        predictions.predicted_cause.notna().all()
        and predictions.confidence.between(0, 1).all()
    )
    labelled = predictions.dropna(subset="cause")
    accuracy = (labelled.cause == labelled.predicted_cause).mean()
    assert accuracy >= 0.35
    assert labelled.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_forecast_outperforms_historical_average(spark, large_sample_dir):
    forecast = learning.cell_accident_forecast(spark, large_sample_dir).toPandas()
    actual = forecast.actual_accidents
    expected = forecast.expected_accidents
    assert (expected > 0).all() and (forecast.groupby(CELL_KEYS).size() == 3).all()
    baseline = forecast.past_accidents / 9
    assert poisson_deviance(actual, expected) < poisson_deviance(actual, baseline)
    assert expected.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_forecast_captures_upward_and_downward_trends(spark):
    rng = np.random.default_rng(0)
    cells = [
        (24 + cell / 10, 121.0, month, rng.poisson(100 * (1 + slope * (month - 6.5))))
        for cell, slope in enumerate(np.linspace(-0.12, 0.12, 20))
        for month in range(1, 13)
    ]
    counts = spark.createDataFrame(
        pd.DataFrame(cells, columns=[*CELL_KEYS, "month", "count"])
    )
    forecast_df = forecast_cell_accidents(
        counts.selectExpr("*", "explode(sequence(1, count))")
    )
    _, _, _, past, actual, expected = forecast_df.toPandas().to_numpy().T
    assert poisson_deviance(actual, expected) < 0.5 * poisson_deviance(actual, past / 9)


def test_forecast_outperforms_historical_average_at_scale(spark, large_sample_dir):
    """Simulate 10x the sample's accidents with the same cells, seasonality and trend variance."""
    rows = pd.DataFrame(fetch_sql_rows(large_sample_dir, "accidents")).query(
        "1 <= month <= 12"
    )
    observed = rows.groupby([*CELL_KEYS, "month"]).size().unstack(fill_value=0)
    cell_totals = observed.sum(axis=1).to_numpy()
    seasonality = observed.sum().to_numpy() / len(rows)
    offsets = np.arange(12) - seasonality @ np.arange(12)
    information = cell_totals * (seasonality @ offsets**2)
    variance = (
        (observed.to_numpy() @ offsets) ** 2 / information - 1
    ).sum() / information.sum()

    rng = np.random.default_rng(0)
    trends = 1 + np.outer(rng.normal(0, np.sqrt(variance), len(cell_totals)), offsets)
    simulated = rng.poisson(
        10 * np.outer(cell_totals, seasonality) * trends.clip(min=0.05)
    )
    assert simulated[:, :9].sum() >= 500_000
    counts = pd.DataFrame(
        simulated, observed.index, pd.RangeIndex(1, 13, name="month")
    ).stack()
    counts = spark.createDataFrame(counts[counts > 0].rename("count").reset_index())
    forecast_df = forecast_cell_accidents(
        counts.selectExpr("*", "explode(sequence(1, count))")
    )
    _, _, _, past, actual, expected = forecast_df.toPandas().to_numpy().T
    assert poisson_deviance(actual, expected) <= 0.95 * poisson_deviance(
        actual, past / 9
    )


def test_claim_model_rates_every_vehicle_type_at_high_cardinality(spark, tmp_path):
    def make_policy(vehicle_type, claims, year=2024):
        start = datetime.date(year, 11, 1)
        end = datetime.date(year + 1, 11, 1)
        return {
            "start_date": start,
            "end_date": end,
            "vehicle_type": vehicle_type,
            "claim_count": claims,
        }

    common_rows = [make_policy(f"type {i % 40}", int(i % 7 == 0)) for i in range(2_800)]
    holdout_rows = [
        make_policy(vehicle_type, None, 2025)
        for vehicle_type in ("rare", "type 1", "unseen", None)
    ]
    policies = assign_ids(
        [*common_rows, *[make_policy("rare", 3)] * 60, *holdout_rows], "policy_id"
    )
    rated_df = insurers.claim_frequency_model(
        spark, create_data_dir(tmp_path, motor_policies=policies)
    )
    rare, common, unseen, missing = (
        row[-1] for row in sorted(collect_tuples(rated_df))
    )
    assert (rare, common) == pytest.approx((3, 1 / 7), rel=0.1)
    assert unseen == missing and common < unseen < 0.3


def test_claim_model_outperforms_flat_rate(spark, large_sample_dir):
    policies = pd.read_parquet(f"{large_sample_dir}/motor_policies.parquet")
    start = pd.to_datetime(policies.start_date)
    end = pd.to_datetime(policies.end_date)
    train_mask = (end > start) & (start < "2025-10-01") & (policies.claim_count >= 0)
    daily_rate = (
        policies.claim_count[train_mask].sum() / (end - start).dt.days[train_mask].sum()
    )
    rated = insurers.claim_frequency_model(spark, large_sample_dir).toPandas()
    assert len(rated) == ((end > start) & (start >= "2025-10-01")).sum()
    assert (rated.expected_claims > 0).all()
    labelled = rated[rated.claim_count >= 0]
    baseline_deviance = poisson_deviance(
        labelled.claim_count, daily_rate * labelled.covered_days
    )
    assert (
        poisson_deviance(labelled.claim_count, labelled.expected_claims)
        <= 0.95 * baseline_deviance
    )


@pytest.mark.parametrize(
    ("query", "change", "kept"),
    [
        (
            learning.fatality_model,
            {"casualty_text": "死亡1"},
            ["record_id", "fatal_probability"],
        ),
        (
            learning.cause_prediction,
            {"cause": "?"},
            ["record_id", "predicted_cause", "confidence"],
        ),
        (
            learning.cell_accident_forecast,
            {"lat": "25.05"},
            [*CELL_KEYS, "month", "expected_accidents"],
        ),
    ],
)
def test_holdout_months_do_not_leak(
    spark, awkward_rows, awkward_dir, tmp_path, query, change, kept
):
    rows = [
        row | change if in_last_quarter(row) else row
        for row in awkward_rows["party_records"]
    ]
    before = collect_tuples(query(spark, awkward_dir).select(*kept))
    assert before and all(row[-1] > 0 for row in before)
    modified_dir = create_data_dir(tmp_path, party_records=rows)
    assert_same_rows(collect_tuples(query(spark, modified_dir).select(*kept)), before)


def test_holdout_claims_do_not_leak(spark, awkward_rows, awkward_dir, tmp_path):
    policies = [
        (
            row | {"claim_count": 9}
            if row["start_date"] >= datetime.date(2025, 10, 1)
            else row
        )
        for row in awkward_rows["motor_policies"]
    ]
    modified_dir = create_data_dir(
        tmp_path, **awkward_rows | {"motor_policies": policies}
    )
    before, after = (
        collect_tuples(
            insurers.claim_frequency_model(spark, data_dir).drop("claim_count")
        )
        for data_dir in (awkward_dir, modified_dir)
    )
    assert before and all(0 < row[-1] < 100 for row in before)
    assert_same_rows(after, before)


def test_models_handle_empty_training_set(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path, party_records=assign_ids([record(month_text="11")])
    )
    assert collect_tuples(learning.cause_prediction(spark, data_dir)) == [
        (1, "speeding", None, None)
    ]
    assert 0 < learning.fatality_model(spark, data_dir).first().fatal_probability < 1
    assert {
        row.odds_ratio for row in learning.fatality_factors(spark, data_dir).collect()
    } == {None}


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_fatality_factors_minimise_penalised_loss(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = pd.DataFrame(fetch_sql_rows(data_dir, "accidents"))
    design_matrix = pd.DataFrame(
        {
            "intercept": True,
            "night": rows.hour.between(0, 5),
            "rain": rows.weather == "雨",
            "intersection": rows.road_type == "交岔路",
            "fast_road": rows.speed_limit >= 60,
            "older_party": rows.party_age.between(65, 120),
            "unprotected": rows.protection == "無",
            "heavy_vehicle": rows.vehicle_type.isin(["大貨車", "客運車"]),
        }
    ).astype(float)
    fitted = learning.fatality_factors(spark, data_dir).toPandas().set_index("term")
    assert fitted.accidents.to_dict() == design_matrix.sum().to_dict()
    coefficients = np.log(fitted.odds_ratio)
    residuals = 1 / (1 + np.exp(-design_matrix @ coefficients)) - (rows.deaths > 0)
    gradient = residuals @ design_matrix + coefficients * (
        coefficients.index != "intercept"
    )
    assert gradient.abs().max() < 1e-7


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_segments_meet_k_means_quality_thresholds(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    grid = pd.DataFrame(fetch_sql_rows(data_dir, "risk_grid")).query(
        "total_accidents >= 4"
    )
    cells = grid.merge(
        learning.cell_profile_segments(spark, data_dir).toPandas(), how="outer"
    )
    assert len(cells) == len(grid) and set(cells.segment) == set(range(5))
    profiles = cells[[f"{name}_count" for name in PROFILE_FEATURES]].div(
        cells.total_accidents, axis=0
    )
    centroids = profiles.groupby(cells.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(distances[cells.index, cells.segment], cells.distance)
    assert (distances.argmin(axis=1) == cells.segment).mean() >= 0.98
    assert (cells.distance**2).mean() <= 0.6 * profiles.var(ddof=0).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_profiles_each_get_a_segment(spark, tmp_path, kinds):
    rain_counts = [0] * 30 + list(range(kinds))
    rows = [
        record((24 + cell / 100, 121), weather="雨" if i < rain_count else "晴")
        for cell, rain_count in enumerate(rain_counts)
        for i in range(4)
    ]
    data_dir = create_data_dir(tmp_path, party_records=assign_ids(rows))
    result_df = learning.cell_profile_segments(spark, data_dir)
    assert set(collect_tuples(result_df.select("segment", "distance"))) == {
        (n, 0.0) for n in range(kinds)
    }


def test_territories_cover_area_and_group_similar_risk(spark, large_sample_dir):
    cells = insurers.rating_territories(
        spark, large_sample_dir, min_policies=300
    ).toPandas()
    raster = cells.pivot(
        index="grid_lat", columns="grid_lng", values="territory_id"
    ).to_numpy()
    assert raster.shape == (501, 351)
    assert count_connected_regions(raster) == cells.territory_id.nunique()
    sizes = cells.groupby("territory_id").policies.transform("sum")
    assert (sizes == cells.territory_policies).all() and sizes.min() >= 300

    policies = cells.loc[cells.index.repeat(cells.policies)]
    assert policies.relativity.mean() == pytest.approx(1)
    assert (
        policies.territory_risk.var()
        > (policies.location_risk - policies.territory_risk).var()
    )
    offsets = policies[CELL_KEYS] - policies.groupby("territory_id")[
        CELL_KEYS
    ].transform("mean")
    assert np.hypot(offsets.grid_lat, offsets.grid_lng).median() < 0.1


def test_territories_respect_min_policies_and_are_compact(spark, large_sample_dir):
    build_territories = partial(insurers.rating_territories, spark, large_sample_dir)
    territory_dfs = run_concurrently(
        spark, [partial(build_territories, min_policies) for min_policies in (50, 150)]
    )
    fine, coarse = (cells.where("policies > 0").toPandas() for cells in territory_dfs)
    assert 50 <= fine.territory_policies.min() < 150 <= coarse.territory_policies.min()
    assert fine.territory_id.nunique() > max(100, 2 * coarse.territory_id.nunique())

    for _, cells in fine.groupby("territory_id"):
        centroid = np.average(cells[CELL_KEYS], axis=0, weights=cells.policies)
        squared_distances = [
            great_circle_km(centroid, cell) ** 2 for cell in cells[CELL_KEYS].to_numpy()
        ]
        spread = np.sqrt(np.average(squared_distances, weights=cells.policies))
        assert (
            cells.territory_spread_km.max() == pytest.approx(spread, abs=0.05)
            and spread <= 20
        )


def test_every_located_policy_is_assigned_a_territory(spark, awkward_dir, awkward_rows):
    cells_df = insurers.rating_territories(spark, awkward_dir, min_policies=20)
    expected_counts = dict(
        collect_tuples(cells_df.select("territory_id", "territory_policies").distinct())
    )
    assigned_df = insurers.policy_territories(spark, awkward_dir, min_policies=20)
    counts = dict(collect_tuples(assigned_df.groupBy("territory_id").count()))
    assert sum(counts.values()) == len(awkward_rows["motor_policies"])
    assert counts.pop(None) and counts == expected_counts
