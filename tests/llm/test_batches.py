"""Tests that texts are passed to Python workers in size-bounded batches."""

import pyarrow as pa
from pyspark.sql import functions as F

from hazardgrid.llm import batches
from tests.support import collect_tuples


def test_slices_are_bounded_and_preserve_all_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 1_000)
    texts = ["", "é" * 5_000, *(["x" * 100] * 30), *([""] * 100)]
    chunks = [chunk.to_pylist() for chunk in batches.iter_slices(pa.array(texts))]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) < 1_000 and len(chunk) < 20 for chunk in chunks)


def test_small_batches_do_not_modify_session_config(spark):
    def get_batch_sizes(arrow_batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in arrow_batches)

    original_conf = spark.conf.getAll
    texts = spark.range(2_000, numPartitions=1).select(F.repeat(F.lit("x"), 10_000))
    batch_sizes = collect_tuples(
        batches.with_small_batches(texts).mapInArrow(get_batch_sizes, "size long")
    )
    assert len(batch_sizes) > 5 and max(batch_sizes)[0] < 3_100_000
    assert spark.conf.getAll == original_conf


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    result_df = invalid_df.select(
        batches.map_texts(lambda: lambda texts: texts, "text", "string")
    )
    assert collect_tuples(result_df) == [("a\ufffdb",)]
