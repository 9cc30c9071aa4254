"""Stable sharding with jump consistent hashing (Lamping and Veach, 2014), using Spark built-ins.

A key's shard depends only on the key and the shard count. Adding a shard moves about one in
``n_shards + 1`` keys, all of them to the new shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hazardgrid.joins import broadcast_if_small
from hazardgrid.llm.columns import let, unique_column_names

# The paper's linear congruential generator (LCG) is ``state * _MULTIPLIER + 1`` modulo 2 ** 64.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 0xFFFFFFFF

# A key needs about ln(n_shards) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128

# Approximate number of independently numbered hash buckets (runs) per shuffle partition.
_RUNS_PER_PARTITION = 8


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of an integer key. A null key is treated as 0."""
    if not 0 < n_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        def advance_state(high: Column) -> Column:
            stride = F.lit(2.0**31) / (F.shiftright(high, 1) + 1)
            return make_state(
                high, low, state.target, F.floor((state.target + 1) * stride)
            )

        high, low = _next_random(state.high, state.low)
        return F.when(state.target < n_shards, let(high, advance_state)).otherwise(
            state
        )

    def finish(state: Column) -> Column:
        limit_error = F.raise_error(F.lit(f"a key made more than {_MAX_JUMPS} jumps"))
        return F.when(state.target < n_shards, limit_error).otherwise(
            state.shard.cast("int")
        )

    key = F.coalesce(key.cast("long"), F.lit(0))
    initial = make_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), F.lit(-1), F.lit(0)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(n_shards, _MAX_JUMPS))), initial, jump, finish
    )


def shard_id(df: DataFrame, key: str, n_shards: int) -> Column:
    """Apply ``jump_hash`` to a key column of any type, hashing non-integer keys first."""
    is_integer = isinstance(df.select(key).schema[0].dataType, IntegralType)
    return jump_hash(F.col(key) if is_integer else F.xxhash64(key), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, *, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same ``key``, including null, share a shard. Slots are ordered by a hash of
    ``row_id``; rows with duplicate ids, including null, get adjacent slots in arbitrary order. All
    rows and columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced.

    To avoid numbering an entire shard or key in one task, the hash range is split into buckets.
    Each bucket is numbered independently and offset by the row count of the preceding buckets.
    ``df`` is scanned twice, the first time for the ``key`` and ``row_id`` columns only.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(
        1, (_RUNS_PER_PARTITION * n_partitions // max(n_shards, 1)).bit_length()
    )
    shard, sort_key, bucket, offset = unique_column_names(
        df, "shard", "order", "run", "before"
    )
    bucketed = df.withColumns(
        {
            shard: shard_id(df, key, n_shards),
            sort_key: F.xxhash64(row_id),
            bucket: F.shiftright(F.xxhash64(row_id), 64 - bucket_bits),
        }
    )
    running_total = F.sum("count").over(Window.partitionBy(shard).orderBy(bucket))
    offsets = (
        bucketed.groupBy(shard, bucket)
        .count()
        .select(shard, bucket, (running_total - F.col("count")).alias(offset))
    )
    row_number = F.row_number().over(
        Window.partitionBy(shard, bucket).orderBy(sort_key)
    )
    return (
        bucketed.join(
            broadcast_if_small(offsets, n_shards << bucket_bits),
            [shard, bucket],
            "left",
        )
        .withColumns({"shard": F.col(shard), "slot": F.col(offset) + row_number - 1})
        .drop(shard, sort_key, bucket, offset)
    )


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG one step, using the two 32-bit halves of its state to avoid long overflow.

    The multiplier's lower half is treated as negative, which keeps every product in range.
    """
    mult_high = (_MULTIPLIER >> 32) + 1
    mult_low = (_MULTIPLIER & _LOW_32_MASK) - 2**32
    low_sum = low * mult_low + 1
    high_sum = (
        (high * mult_low).bitwiseAND(_LOW_32_MASK)
        + low * mult_high
        + F.shiftright(low_sum, 32)
    )
    return high_sum.bitwiseAND(_LOW_32_MASK), low_sum.bitwiseAND(_LOW_32_MASK)
