"""Connected components by randomised contraction.

Each iteration merges every node into the lowest-hash node it is known to be connected to. This
removes a constant fraction of the nodes in any graph, so the iteration count is logarithmic in
graph size regardless of diameter, and each iteration processes less data than the last. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.plans.reuse import materialize
from pulseloom.storage import Location

# Number of Arrow batches a task processes at once: two million edges at the default batch size.
BATCHES_PER_CHUNK = 200


def connected_components(
    edges_df: DataFrame, scratch: Location | None = None
) -> DataFrame:
    """Label each connected `node` with its `component`, given `bigint` edges `(a, b)`.

    A component is identified by one of its nodes. Each iteration is materialized, in `scratch` if
    provided, so both join inputs are plain tables and adaptive query execution (AQE) can split the
    skewed partitions of high-degree nodes.
    """
    edges_df = materialize(_simplify_edges(edges_df), scratch)
    leader_mappings = []
    while not edges_df.isEmpty():
        leaders_df = materialize(
            _select_leaders(edges_df, seed=len(leader_mappings)), scratch
        )
        leader_mappings.append(leaders_df)
        edges_df = materialize(
            _simplify_edges(
                _relabel_endpoint(
                    _relabel_endpoint(edges_df, "a", leaders_df), "b", leaders_df
                )
            ),
            scratch,
        )
    labels_df = edges_df.toDF("node", "component").limit(0)
    for leaders_df in reversed(leader_mappings):
        leader_labels_df = labels_df.withColumnRenamed("node", "leader")
        labels_df = leaders_df.join(leader_labels_df, "leader", "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels_df


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    canonical_df = edges_df.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return canonical_df.distinct()


def _relabel_endpoint(
    edges_df: DataFrame, endpoint: str, leaders_df: DataFrame
) -> DataFrame:
    """Replace one endpoint of each edge with its leader."""
    joined_df = edges_df.join(leaders_df.withColumnRenamed("node", endpoint), endpoint)
    return joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Select each node's `leader`: its lowest-hash candidate across all edge chunks."""
    hashed_df = edges_df.withColumns(
        {
            f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    candidates_df = hashed_df.mapInArrow(
        _propose_leaders, "node bigint, leader bigint, hash bigint"
    )
    return candidates_df.groupBy("node").agg(F.min_by("leader", "hash").alias("leader"))


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate leader per chunk: the lowest-hash node reachable within it."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        # The hash is a bijection on a single 64-bit value, so it uniquely identifies the node.
        endpoint_hashes = np.concatenate([edges["hash_a"], edges["hash_b"]])
        hashes, first_indices, endpoint_indices = np.unique(
            endpoint_hashes, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
        roots = _find_component_roots(*np.split(endpoint_indices, 2), len(nodes))
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[roots], "hash": hashes[roots]}
        )


def _find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Find the smallest index in each node's component using union-find with path compression."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots
