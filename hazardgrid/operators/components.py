"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.joins import materialize_lookup
from hazardgrid.operators.kernels import find_component_roots
from hazardgrid.runtime import materialize, materialize_with_metrics

# A task holds its edges in a few arrays of longs, about 100 MB in total at this size.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, near: Sequence[str] = (), edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list of long ``src`` and ``dst`` columns.

    A component is identified by one of its nodes. Each task computes the local components of its
    partition. Local components that share a node form a smaller graph, which is contracted
    recursively until no edges remain.

    Edges are range-partitioned, so high-degree nodes are also split across tasks. If the ``near``
    columns co-locate adjacent edges, as a coordinate does, the first pass does nearly all the work.
    """
    sort_columns = [*near, "src", "dst"]
    edges, metrics = materialize_with_metrics(
        edges.select(*sort_columns), edges="count(*)"
    )
    num_partitions = math.ceil(metrics["edges"] / edges_per_task)
    if num_partitions == 0:
        return edges.selectExpr("src AS node", "dst AS component").limit(0)
    if num_partitions == 1:
        return materialize_lookup(_merge_in_tasks(edges.coalesce(1)))

    local_components = materialize(
        _merge_in_tasks(edges.repartitionByRange(num_partitions, *sort_columns))
    )
    representative = F.expr("min_by(component, xxhash64(component)) AS component")
    labels = materialize(local_components.groupBy("node").agg(representative))
    contracted_edges = (
        local_components.toDF("node", "src")
        .join(labels.toDF("node", "dst"), "node")
        .filter("src != dst")
        .select("src", "dst")
        .distinct()
    )
    merged_components = connected_components(
        contracted_edges, edges_per_task=edges_per_task
    )
    return materialize_lookup(relabel(labels, "component", merged_components))


def relabel(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Replace each row's ``node`` with its component id. Isolated nodes keep their own id."""
    return (
        rows.join(components.toDF(node, "_component"), node, "left")
        .withColumn(node, F.coalesce("_component", node))
        .select(*rows.columns)
    )


def _merge_in_tasks(edges: DataFrame) -> DataFrame:
    """Label each node with the lowest-hash node reachable within its partition.

    Ordering by hash rather than id contracts a long chain along its whole length, not just one end.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not arrays:
            return
        endpoints, hashes = np.concatenate(arrays, axis=1).reshape(2, -1)
        # The hash is collision-free on longs, so each distinct hash identifies one node.
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    hashed_edges = edges.selectExpr("src", "dst", "xxhash64(src)", "xxhash64(dst)")
    return hashed_edges.mapInArrow(label_partition, "node long, component long")
