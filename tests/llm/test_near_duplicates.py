"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from hazardgrid import joins
from hazardgrid.llm import linking, near_duplicates, queries, set_filters
from hazardgrid.llm.crowds import group_by_rare_shingles
from hazardgrid.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    hamming_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, reference_components, collect_tuples


def deduplicate_brute_force(texts, width):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width, 0) + bool(words))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = list(map(get_shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    components = reference_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in components.items()
    ]


def mutate_text(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for idx in rng.sample(range(len(words)), n_edits):
        words[idx] = f"edit{rng.random()}"
    return " ".join(words)


def numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def generate_near_duplicate_texts():
    """Return duplicates, transitive matches, a near-threshold cluster and boilerplate overlaps."""
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("Word", "wORD\n", "É", "é", "a b", "b a", "a b a b a", "b a b"),
        *(numbered_words(0, end) for end in (81, 101)),
        *(numbered_words(200, end) for end in (280, 301)),
        *(numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(12)),
        *(mutate_text(prose(1), seed, 1 + seed % 6) for seed in range(60)),
        *(f"{prose(2, 100)} {prose(100 + seed, 5 + seed)}" for seed in range(30)),
        *[prose(3)] * 20,
        *(mutate_text(prose(4, 5_000), seed, 40) for seed in range(2)),
    ]


@pytest.mark.parametrize(("width", "tile_rows"), [(2, 6), (5, 1024)])
def test_groups_match_brute_force(spark, monkeypatch, width, tile_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100 * tile_rows)
    texts = generate_near_duplicate_texts()
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "node", "kept", "component_id"
    )
    result_df = find_near_duplicates(
        documents_df, shingle_words=width, tile_rows=tile_rows
    )
    assert_same_rows(collect_tuples(result_df), deduplicate_brute_force(texts, width))


def test_links_pairs_missed_by_signature_matching(spark):
    # Each pair shares 80 of 100 shingles. The signatures of the first and last pairs share no
    # blocking key, and those of the second pair exceed the Hamming distance threshold.
    starts = (28_370, 50_642, 110_493)
    texts = [
        numbered_words(start, start + n_words)
        for start in starts
        for n_words in (81, 101)
    ]
    actual = collect_tuples(
        find_near_duplicates(make_documents_df(spark, texts * 2), shingle_words=2)
    )
    assert {row[2] for row in actual} == {0, 2, 4}
    assert_same_rows(actual, deduplicate_brute_force(texts * 2, 2))


def test_oversized_buckets_keep_all_matches_regardless_of_signature_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TOLERATED_DEVIATIONS", -5)
    texts = generate_near_duplicate_texts()
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), shingle_words=2, tile_rows=6
    )
    assert_same_rows(collect_tuples(result_df), deduplicate_brute_force(texts, 2))


@pytest.mark.parametrize("percent", [10, 50, 80, 100])
def test_similar_sets_always_share_a_blocking_key_and_pass_parity_filter(percent):
    rng, arrays = np.random.default_rng(percent), []
    for size in [*range(1, 42), 255, 256, 300, 320, 640]:
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        min_size = -(-size * percent // 100)
        for sample_size in (size, min_size, *rng.integers(min_size, size + 1, 6)):
            arrays.append(np.sort(rng.choice(hashes, sample_size, replace=False)))
    rarity = rng.integers(1, 4, set_filters._RARITY_SLOTS, np.uint8)
    keys = [
        set(set_filters.blocking_keys(array, percent / 100, rarity).tolist())
        for array in arrays
    ]
    bitmaps = pa.array([set_filters.parity_bitmap(array) for array in arrays])
    may_be_similar = set_filters.parity_test(bitmaps, percent / 100)
    hash_sets = [set(array.tolist()) for array in arrays]
    for a, x in enumerate(hash_sets):
        similar = [
            b
            for b, y in enumerate(hash_sets)
            if 100 * len(x & y) >= percent * len(x | y)
        ]
        assert all(keys[a] & keys[b] for b in similar)
        assert len(similar) > 1 and may_be_similar(a, np.array(similar)).all()


@pytest.mark.parametrize("allowed", [0, 1, 2])
def test_signatures_within_pigeonhole_bound_are_always_linked(spark, allowed):
    rng = np.random.default_rng(0)
    n_chunks = near_duplicates.CHUNKS
    rows = []
    for pair in range(60):
        signature = rng.integers(256, size=(n_chunks, 8), dtype=np.uint8)
        # Worst case within the bound: all chunks but one exceed the allowed error count by one.
        error_counts = allowed + (np.arange(n_chunks) != pair % n_chunks)
        error_mask = rng.permuted(np.arange(8) < error_counts[:, None], axis=1)
        for node, symbols in enumerate(
            (signature, signature ^ error_mask), start=2 * pair
        ):
            rows.append((node, symbols.view(np.int64).ravel().tolist()))
    signatures_df = make_df(spark, rows, "node long, signature array<long>")
    bound = (allowed + 1) * n_chunks - 1
    components = dict(
        collect_tuples(hamming_components(signatures_df, bound, chunk_errors=allowed))
    )
    assert all(components[node] == components[node ^ 1] for node in range(120))
    assert len(set(components.values())) == 60
    assert hamming_components(signatures_df, bound - 1, chunk_errors=allowed).isEmpty()


@pytest.fixture
def seats(monkeypatch):
    """Record the total and maximum tile size for each comparison pass."""
    tile_stats, original_links = [], linking._links

    def links_spy(tiles_df, *args):
        tile_stats.append(
            tiles_df.selectExpr("sum(size(seats))", "max(size(seats))").first()
        )
        return original_links(tiles_df, *args)

    monkeypatch.setattr(linking, "_links", links_spy)
    return tile_stats


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_always_share_a_rare_shingle(spark, percent):
    rng = random.Random(percent)
    shingle_sets = [set(rng.sample(range(12), rng.randint(1, 12))) for _ in range(200)]
    rows = [
        (0, node % 190, sorted(shingles)) for node, shingles in enumerate(shingle_sets)
    ]
    shingles_df = make_df(
        spark, rows + rows[:20], "crowd long, node long, shingles array<long>"
    )
    groups = defaultdict(set)
    for group, node, _ in collect_tuples(
        group_by_rare_shingles(shingles_df, percent / 100)
    ):
        groups[node].add(group)
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= percent * len(x | y)
    ]
    assert edges and all(groups[a % 190] & groups[b % 190] for a, b in edges)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, seats):
    def make_page(page_id, n_unique_words):
        return f"{numbered_words(0, 100)} {numbered_words(100 * page_id, 100 * page_id + n_unique_words)}"

    # Pages with up to 22 unique words are connected only through the page with two unique words.
    texts = [make_page(page_id, 13 + page_id % 25) for page_id in range(1, 800)]
    texts += [make_page(800, 2), texts[20], make_page(24, 36), make_page(49, 35)]
    result_df = find_near_duplicates(make_documents_df(spark, texts), tile_rows=20)
    assert_same_rows(collect_tuples(result_df), deduplicate_brute_force(texts, 5))
    # An all-pairs comparison would replicate each page to 40 tiles.
    assert sum(total_rows or 0 for total_rows, _ in seats[2:]) < 5 * len(texts)


def test_large_near_duplicate_cluster_has_bounded_tile_replication(spark, seats):
    documents_df = make_documents_df(
        spark, [f"{numbered_words(0, 200)} {doc_id}" for doc_id in range(1_500)]
    )
    result_df = find_near_duplicates(documents_df, tile_rows=100)
    assert collect_tuples(result_df.groupBy("component_id").count()) == [(0, 1_500)]
    (
        (signature_pass_rows, _),
        (one_error_pass_rows, _),
        (text_pass_rows, max_tile_size),
    ) = seats
    assert one_error_pass_rows is None
    assert (
        signature_pass_rows < near_duplicates.CHUNKS * 1_500
        and text_pass_rows < 1_600
        and max_tile_size < 150
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, prose(1)),
        (5, prose(1)),
        (7, mutate_text(prose(1), 0, 1)),
        (7, prose(1)),
        (9, prose(2)),
    ]
    rows += [(None, prose(2)), (None, prose(2)), (11, None), (12, None), (13, " ")]
    documents_df = with_conflicting_columns(
        make_df(spark, rows), "_node", "row", "kept"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "text")), [rows[0], *rows[4:]]
    )


def test_exact_duplicate_rows_are_compared_once(spark, monkeypatch):
    payload_counts = []
    original_links = linking._links

    def links_spy(tiles_df, payloads_df, compare):
        payload_counts.append(payloads_df.count())
        return original_links(tiles_df, payloads_df, compare)

    monkeypatch.setattr(linking, "_links", links_spy)
    rows = [(1, mutate_text(prose(1), 0, 1)), (3, prose(2)), *[(2, prose(1))] * 2_000]
    result_df = (
        find_near_duplicates(make_df(spark, rows))
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert_same_rows(collect_tuples(result_df), [(1, 1, 1), (2, 1, 2_000), (3, 3, 1)])
    assert max(payload_counts) == 3


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_near_duplicate_groups_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(
        collect_tuples(queries.near_duplicate_groups(spark, sample_dir)), expected
    )
