"""Join and partitioning strategies for large tables and skewed keys.

- One side is usually small: ``materialize_lookup``, or ``broadcast_if_small`` if already stored.
- A table and its own aggregate: ``join_summary``.
- Two large sides: ``join_large``, or ``join_salted`` for many-to-many joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.runtime import materialize_with_metrics

# Lookup tables here have only a few narrow columns, so this many rows stay under 100 MB.
MAX_BROADCAST_ROWS = 500_000

# A key with fewer rows than this is never worth salting.
MIN_ROWS_PER_SALT = 2_000


def broadcast_if_small(lookup_df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``size`` (the row count by default) is within the broadcast limit.

    Larger tables use a sort-merge join, which can spill to disk and lets Spark split skewed keys.
    """
    size = lookup_df.count() if size is None else size
    return lookup_df.hint("broadcast" if size <= MAX_BROADCAST_ROWS else "merge")


def materialize_lookup(rows: DataFrame, size: str = "count(*)") -> DataFrame:
    """Materialize a join input and apply ``broadcast_if_small`` using the SQL aggregate ``size``."""
    rows, metrics = materialize_with_metrics(rows, size=size)
    return broadcast_if_small(rows, metrics["size"] or 0)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``summary`` with one row per join key.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle, which an aggregate on the same keys does not. The rebalance hint adds that shuffle.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def join_large(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large tables with a sort-merge join, which can spill to disk and split skewed keys.

    Spark's size estimates ignore ``explode``, so without a hint it may broadcast a huge table.
    Right-side rows are buffered per key, so pass the skewed table as ``left``.
    """
    return left.join(right.hint("merge"), list(keys), how)


def join_salted(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Run ``join_large`` on a 64-bit hash key, salting skewed keys to spread them across tasks.

    AQE detects skew by input bytes, so it misses keys with few rows but a large many-to-many
    output. ``rows`` is read twice. Its keys are counted in a fixed number of hash buckets, and a
    bucket above the target row count gets enough salts to meet that target.
    """
    num_splits = 16 * _shuffle_partitions(rows)
    bucket = F.expr(f"pmod({key}, {16 * num_splits}) AS _lane")
    bucket_counts, metrics = materialize_with_metrics(
        rows.groupBy(bucket).count(),
        total="coalesce(sum(count), 0)",
        most="coalesce(max(count), 0)",
    )
    rows_per_salt = max(MIN_ROWS_PER_SALT, metrics["total"] // num_splits)
    if metrics["most"] <= rows_per_salt:
        return join_large(rows, others, [key])
    skewed_buckets = broadcast_if_small(
        bucket_counts.filter(f"count > {rows_per_salt}").toDF("_lane", "_rows"),
        num_splits,
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", bucket)
            .join(skewed_buckets, "_lane", "left")
            .select(*df.columns, salt)
        )

    num_salts = F.expr(f"coalesce(ceil(_rows / {rows_per_salt}), 1)")
    hashed_salt = F.pmod(F.xxhash64(*rows.columns), num_salts).alias("_salt")
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    return join_large(
        with_salt(rows, hashed_salt), with_salt(others, exploded_salts), [key, "_salt"]
    ).drop("_salt")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that is expensive relative to its input size.

    Requesting more partitions than ``spark.sql.shuffle.partitions`` stops Spark from optimizing
    away the repartition or coalescing the still small partitions. A later aggregation on the same
    keys needs no additional shuffle.
    """
    return rows.repartition(2 * _shuffle_partitions(rows), *keys)


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
