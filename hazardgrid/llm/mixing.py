"""Mix sources to target weights and split the result into representative shards.

Each source's documents are put in a seeded random order, split into blocks and repeated until the
source's target is reached. This fixes an exact block quota per source. A binary tree splits the
quotas across shards, with one multivariate hypergeometric draw per node. Each shard then takes its
own range of every source's permuted blocks and shuffles its documents locally. Per-source block
counts are distributed as in a global shuffle of all blocks, but there is no global sort and no
task has to hold an entire source.
"""

import math
import random
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardgrid.joins import broadcast_if_small
from hazardgrid.llm.columns import unique_column_names
from hazardgrid.runtime import materialize, create_small_table

# A plan stores a few numbers per source. Exceeding this limit raises; sources are never dropped.
MAX_SOURCES = 100_000

# Bit width of the hash used to order documents.
_SORT_KEY_BITS = 62

# Approximate number of bucket sums collected per cutoff search step, across all sources.
_SUMS_PER_STEP = 1 << 16

# NumPy's hypergeometric sampling is exact up to this population size.
_MAX_BLOCKS = 10**9 - 1

Source = str | None


@dataclass(frozen=True)
class SourceAllocation:
    """A source's allocation: full ``passes``, plus documents with a sort key below ``cut_off``."""

    size: int
    target: float
    passes: int
    cut_off: int


@dataclass(frozen=True)
class MixPlan:
    """Per-source allocations and the ``seed`` that determines document order."""

    shares: dict[Source, SourceAllocation]
    seed: int


def measure_documents(
    documents: DataFrame, size: Column, *, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Materialize each row's ``key``, ``source`` and ``size`` so planning does not scan the text.

    The size may be in any unit, such as words or tokens. Null or negative sizes become 0.
    """
    return materialize(
        documents.select(
            F.col(key).alias("key"),
            F.col(source).cast("string").alias("source"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        )
    )


def get_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Return each source's total size, in code point order. Null is its own source, sorted last."""
    totals = doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix can have {MAX_SOURCES} sources; group them first")
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_passes: float,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_passes`` times its size.

    Any excess over a source's cap is redistributed to the others by weight. Sources without a
    positive weight get a target of 0.
    """
    targets = dict.fromkeys(sizes, 0.0)
    active = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name, 0) > 0
    }
    budget_left = Fraction(budget)
    weight_left = sum(active.values())
    for name in sorted(active, key=lambda name: sizes[name] / active[name]):
        target = min(
            budget_left * active[name] / weight_left, Fraction(max_passes) * sizes[name]
        )
        targets[name] = float(target)
        budget_left = budget_left - target
        weight_left = weight_left - active[name]
    return targets


def plan_mix(
    doc_sizes: DataFrame, targets: Mapping[Source, float], seed: int = 0
) -> MixPlan:
    """Plan a mix of whole documents that meets each target to within half a document.

    Rows with the same key within a source, including null keys, are selected together as one
    document. Sources with no target or a total size of 0 contribute nothing.
    """
    sizes = get_source_sizes(doc_sizes)
    clamped = {
        name: max(targets.get(name, 0.0), 0.0) if sizes[name] else 0.0 for name in sizes
    }
    passes = {name: int(clamped[name] // max(sizes[name], 1)) for name in sizes}
    remainders = {name: clamped[name] - passes[name] * sizes[name] for name in sizes}
    cutoffs = _find_cutoffs(
        doc_sizes, {name: rem for name, rem in remainders.items() if rem > 0}, seed
    )
    allocations = {
        name: SourceAllocation(
            size, float(clamped[name]), passes[name], cutoffs.get(name, 0)
        )
        for name, size in sizes.items()
    }
    return MixPlan(allocations, seed)


def mix_sources(
    documents: DataFrame,
    plan: MixPlan,
    *,
    key: str = "doc_id",
    source: str = "source",
    shard_size: int = 2_000_000,
    blocks_per_shard: int = 128,
) -> DataFrame:
    """Apply a mix plan, returning one row per sampled copy of a document, with all its columns.

    Adds zero-based ``epoch`` (copy index), ``shard`` (output shard) and ``position`` (index within
    the shard), overwriting columns with those names. Shards hold about ``shard_size`` each, and
    their block counts differ by at most one. The result is deterministic for a given plan and
    input, regardless of partitioning. An empty input or plan produces an empty result.
    """
    spark = documents.sparkSession
    total = sum(alloc.target for alloc in plan.shares.values())
    shards = max(1, math.ceil(total / shard_size))
    block_size = max(1.0, total / (shards * blocks_per_shard))

    layouts, quotas = [], []
    for source_id, (name, alloc) in enumerate(plan.shares.items()):
        blocks_per_pass = max(1, round(alloc.size / block_size))
        width = -(-(1 << _SORT_KEY_BITS) // blocks_per_pass)
        layouts.append(
            (name, source_id, alloc.passes, alloc.cut_off, blocks_per_pass, width)
        )
        quotas.append(alloc.passes * blocks_per_pass + -(-alloc.cut_off // width))

    layout, epoch, block, shard = unique_column_names(
        documents, "layout", "epoch", "block", "shard"
    )
    fields = "number long, passes long, cut_off long, per_pass long, width long"
    sort_key = _order(key, plan.seed)
    layout_col = F.col(layout)
    copies = layout_col.passes + (sort_key < layout_col.cut_off).cast("long")
    index = F.col(epoch) * layout_col.per_pass + F.call_function(
        "div", sort_key, layout_col.width
    )
    assignments = _assign_blocks_to_shards(spark, quotas, shards, plan.seed).toDF(
        block, shard
    )
    shard_window = Window.partitionBy(shard).orderBy(F.xxhash64(sort_key, epoch), block)
    return (
        _join_source_values(documents, source, layouts, fields, layout)
        .filter(copies > 0)
        .withColumn(epoch, F.explode(F.sequence(F.lit(0), copies - 1)))
        .withColumn(block, index * len(quotas) + layout_col.number)
        .join(broadcast_if_small(assignments, sum(quotas)), block)
        .withColumns(
            {
                "epoch": F.col(epoch).cast("int"),
                "shard": F.col(shard),
                "position": F.row_number().over(shard_window) - 1,
            }
        )
        .drop(layout, epoch, block, shard)
    )


def sample_shard_counts(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-source block counts for all shards before ``shard`` and for ``shard`` itself.

    Each tree node has its own seed, so all shards compute the same splits without coordination.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    start, end = 0, shards
    while end - start > 1:
        middle = (start + end) // 2
        n_left = total * middle // shards - total * start // shards
        left = np.random.default_rng([seed, start, end]).multivariate_hypergeometric(
            quotas, n_left
        )
        if shard < middle:
            quotas, end = left, middle
        else:
            offsets = offsets + left
            quotas = quotas - left
            start = middle
    return offsets, quotas


def permuted(ranks: np.ndarray, size: int, seed: str) -> np.ndarray:
    """Map ``ranks`` through a seeded affine permutation of ``0 .. size - 1``."""
    rng = random.Random(seed)
    shift = rng.randrange(size)
    stride = rng.randrange(size)
    while math.gcd(stride, size) != 1:
        stride += 1
    return (ranks * stride + shift) % size


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: list[int], shards: int, seed: int
) -> DataFrame:
    """Assign each ``block`` to a ``shard``. A block id encodes its index and its source id."""
    if sum(quotas) > _MAX_BLOCKS:
        raise ValueError(
            "the mix has too many blocks; raise shard_size or lower blocks_per_shard"
        )

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = sample_shard_counts(
                np.array(quotas, np.int64), shards, shard, seed
            )
            blocks = []
            for source_id in np.flatnonzero(counts):
                ranks = offsets[source_id] + np.arange(counts[source_id])
                indices = permuted(ranks, quotas[source_id], f"{seed} {source_id}")
                blocks.extend(indices * len(quotas) + source_id)
            if blocks:
                yield pa.record_batch(
                    {"block": blocks, "shard": np.full(len(blocks), shard, "i4")}
                )

    return spark.range(shards).mapInArrow(assign_blocks, "block long, shard int")


def _find_cutoffs(
    doc_sizes: DataFrame, targets: Mapping[Source, float], seed: int
) -> dict[Source, int]:
    """Find each source's sort key cutoff, below which the total size is closest to its target.

    Uses radix selection: each step splits the search range into equal-width buckets, sums their
    sizes and narrows to the bucket containing the cutoff, until it holds a single document.
    """
    keyed = doc_sizes.filter("size > 0").select(
        "source", "size", _order("key", seed).alias("at")
    )
    pending = {
        name: (0, 1 << _SORT_KEY_BITS, target) for name, target in targets.items()
    }
    cutoffs = {}
    while pending:
        n_buckets = max(2, _SUMS_PER_STEP // len(pending))
        ranges = [(name, low, high) for name, (low, high, _) in pending.items()]
        bucket = F.expr(
            f"(at - span.low) div ((span.high - span.low) div {n_buckets} + 1)"
        )
        bucket_sums = (
            _join_source_values(keyed, "source", ranges, "low long, high long", "span")
            .filter("at BETWEEN span.low AND span.high")
            .groupBy("source", bucket)
            .agg(
                F.min("at").alias("low"),
                F.max("at").alias("high"),
                F.sum("size").alias("size"),
            )
            .select("low", "high", "size", "source")
        )
        remainders, pending = {
            name: remainder for name, (_, _, remainder) in pending.items()
        }, {}
        for low, high, size, name in sorted(
            bucket_sums.collect(), key=lambda row: row.low
        ):
            remainder = remainders[name]
            remainders[name] -= size
            if 0 < remainder <= size and low < high:
                pending[name] = low, high, remainder
            elif 0 < remainder <= size:
                cutoffs[name] = low + (2 * remainder >= size)
    return cutoffs


def _order(key: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _SORT_KEY_BITS)


def _join_source_values(
    rows: DataFrame, source: str, values: list[tuple], fields: str, name: str
) -> DataFrame:
    """Attach per-source ``values`` as the struct column ``name``, using a null-safe inner join."""
    table = create_small_table(
        rows.sparkSession, values, StructType.fromDDL(f"source string, {fields}")
    )
    lookup = broadcast_if_small(table.select(F.struct("*").alias(name)), len(values))
    return rows.join(
        lookup, F.col(source).cast("string").eqNullSafe(F.col(name).source)
    )
