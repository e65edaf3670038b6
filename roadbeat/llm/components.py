"""Connected components by graph contraction, with a bounded partition of the edges per task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from roadbeat.llm.bloom import generate_odd_multipliers
from roadbeat.operators.joins import null_safe_join
from roadbeat.workspace import materialize

LINKS_PER_TASK = 250_000


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return nodes, nodes[parents]


def with_component_ids(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add ``component_id`` (the smallest ``id`` in the node's component) and a ``root`` node.

    ``nodes`` has one row per 64-bit ``node``, and each row of ``edges`` connects ``a`` and ``b``.
    Null ids are ignored, so ``component_id`` is null only if every id in the component is null.
    ``root`` uniquely identifies a component even when ids are null or duplicated.
    """
    roots = _find_roots(
        materialize(edges.select("a", "b"), "links"), edges_per_task, depth=0
    )
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    connected_nodes = nodes.join(roots, "node")
    component_ids = connected_nodes.groupBy("root").agg(
        F.min("id").alias("component_id")
    )
    labeled = null_safe_join(with_roots, component_ids, "root", "left")
    return labeled.withColumn("component_id", coalesce("component_id", "id"))


def _find_roots(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    """Map each ``node`` that has an edge to the ``root`` of its connected component.

    Edges are partitioned by a hash of both endpoints, so high-degree nodes do not cause skew. Each
    task contracts its partition into stars, and centres that share a node are merged recursively.
    Each round picks centres in a new pseudorandom order, so chains also shrink geometrically.
    """
    num_partitions = math.ceil(edges.count() / edges_per_task)
    multiplier = generate_odd_multipliers(1, seed=depth)[0]
    inverse_multiplier = np.uint64(pow(int(multiplier), -1, 2**64))

    def contract_to_stars(partition: pa.Table) -> pa.Table:
        src, dst = (
            partition[column].to_numpy().view(np.uint64) * multiplier for column in "ab"
        )
        nodes, centres = find_local_roots(src, dst)
        return pa.table(
            {
                "node": (nodes * inverse_multiplier).view(np.int64),
                "centre": (centres * inverse_multiplier).view(np.int64),
                "rank": (centres ^ np.uint64(2**63)).view(np.int64),
            }
        )

    partitioned = edges.withColumn(
        "share", pmod(xxhash64("a", "b"), lit(max(num_partitions, 1)))
    )
    contracted = partitioned.groupBy("share").applyInArrow(
        contract_to_stars, "node BIGINT, centre BIGINT, rank BIGINT"
    )
    contracted = materialize(contracted, "stars")
    if num_partitions <= 1:
        return contracted.select("node", col("centre").alias("root"))
    parents = contracted.groupBy("node").agg(min_by("centre", "rank").alias("parent"))
    unmerged = null_safe_join(contracted, parents, "node").filter("centre <> parent")
    centre_edges = unmerged.select(
        col("centre").alias("a"), col("parent").alias("b")
    ).distinct()
    parent_roots = _find_roots(
        materialize(centre_edges, "links"), edges_per_task, depth + 1
    )
    resolved = null_safe_join(
        parents, parent_roots.withColumnRenamed("node", "parent"), "parent", "left"
    )
    return materialize(
        resolved.select("node", coalesce("root", "parent").alias("root")), "roots"
    )
