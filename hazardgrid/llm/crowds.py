"""Exact prefix filtering for clusters of documents that look similar due to shared boilerplate.

Shingles are ordered by ascending frequency within each cluster. The overlap of two sets is bounded
by the shorter of their suffixes from the first shared shingle (Xiao, Wang, Lin and Yu, 2008).
Similar sets must therefore share one of their rarest shingles. Boilerplate common to the whole
cluster sorts last, so it only groups documents that contain little else.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.joins import join_summary, materialize_lookup
from hazardgrid.runtime import materialize

# Relative tolerance on the bounds, so that rounding cannot exclude a pair exactly at the threshold.
_EPSILON = 1e-9


def group_by_rare_shingles(shingle_sets: DataFrame, similarity: float) -> DataFrame:
    """Assign nodes to candidate groups so that similar sets in the same cluster share a group.

    ``shingle_sets`` has long columns ``crowd`` (the cluster ID) and ``node``, and an array of
    distinct ``shingles``. A node may have several sets. Each output ``group`` corresponds to a
    shingle, and ``rank`` is the number of rarer shingles in the member's set. Sets that cannot
    reach the ``similarity`` threshold with any other set are dropped.
    """
    threshold = similarity * (1 - _EPSILON)
    sized_sets = materialize(
        shingle_sets.withColumns(
            {"digest": F.xxhash64("crowd", "shingles"), "size": F.size("shingles")}
        )
    )
    postings = sized_sets.withColumn("shingle", F.explode("shingles")).select(
        "node", "digest", "size", F.xxhash64("crowd", "shingle").alias("group")
    )
    shared_shingles = materialize_lookup(
        postings.groupBy("group").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node", "digest").orderBy(
        F.desc("count"), "group"
    )
    prefixes = materialize(
        postings.join(shared_shingles, "group")
        .withColumn("remaining", F.dense_rank().over(frequency_window))
        .filter(F.col("remaining") >= threshold * F.col("size"))
        .select("group", "node", "size", "remaining")
    )

    # Size of the largest set with which the remaining shingles could still meet the threshold.
    max_match_size = F.col("remaining") * (1 + 1 / threshold) - F.col("size")
    size_bounds = prefixes.groupBy("group").agg(
        F.min("size").alias("smallest"), F.max(max_match_size).alias("farthest")
    )
    return (
        join_summary(prefixes, size_bounds, ["group"])
        .filter(
            (max_match_size >= F.col("smallest")) & (F.col("size") <= F.col("farthest"))
        )
        .selectExpr("group", "node", "size - remaining AS rank")
    )
