"""Test that the space-time scan scales its partition count with input size. Data is synthetic."""

import random

from hazardgrid.operators import hazards
from hazardgrid.plans import history
from tests.support import (
    timestamp_at,
    assert_matches_sql,
    create_data_dir,
    assign_ids,
    record,
)


def test_scan_bounds_partition_size_and_compares_candidates_across_boundaries(
    spark, tmp_path, monkeypatch
):
    rng, rows = random.Random(3), []
    for _ in range(150):
        north = rng.randrange(40)
        east = rng.randrange(40)
        first_day = rng.randrange(120)
        for _ in range(rng.randint(4, 14)):
            point = (
                25 + (north + rng.randrange(3)) / 1000,
                121 + (east + rng.randrange(3)) / 1000,
            )
            rows.append(
                record(point, timestamp_at(86400 * (first_day + rng.randrange(6))))
            )
    data_dir = create_data_dir(tmp_path, party_records=assign_ids(rows))
    avg_partition_sizes = []
    original_around = hazards._around

    def spy_around(*args):
        replicated_df = original_around(*args)
        avg_partition_sizes.append(
            replicated_df.count() / replicated_df.rdd.getNumPartitions()
        )
        return replicated_df

    monkeypatch.setattr(hazards, "_around", spy_around)
    monkeypatch.setattr(hazards, "_ROWS_PER_TASK", 1_000, raising=False)
    result_df = history.passing_hazards(spark, data_dir)
    assert len(avg_partition_sizes) == 2 and max(avg_partition_sizes) <= 1_000
    assert result_df.count() > 50
    assert_matches_sql(result_df, "passing_hazards", data_dir)
