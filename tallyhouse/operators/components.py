"""Connected components by randomised contraction.

See H. Bögeholz, M. Brand and R.-A. Todor, *In-database connected component analysis*, ICDE 2020.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame, stored: bool = False) -> DataFrame:
    """Label each node in undirected (``node``, ``neighbour``) edges with a representative node of its component.

    Node IDs may be numbers or strings. Returns ``node`` and ``component``, omitting nodes that have only self-loops.
    Each iteration merges every node into the lowest-hash node reachable within any single batch of edges, until no
    edges remain. Each new hash seed shrinks the graph by a constant factor regardless of its shape, so long chains need
    O(log n) iterations. Each seed is used twice, because the second iteration fully contracts every star.

    Set ``stored`` to skip the initial materialization when the edges are persisted or cheap to derive from stored data.
    """
    leader_mappings = []
    edges = _drop_self_loops(edges) if stored else _simplify_edges(edges)
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings) // 2))
        leader_mappings.append(leaders)
        edges = _simplify_edges(_contract_edges(edges, leaders))

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        resolved = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = resolved.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return materialize(labels) if leader_mappings else labels


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return edges.where(col("node") != col("neighbour")).select(*endpoints)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return materialize(_drop_self_loops(edges).distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["node"].dataType.simpleString()
    hashed_edges = edges.select(
        "*",
        *(
            xxhash64(lit(seed), endpoint).alias(f"{endpoint}_hash")
            for endpoint in edges.columns
        ),
    )
    candidates = hashed_edges.mapInArrow(
        _find_leader_candidates, f"node {node_type}, hash bigint, leader {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(struct("hash", "leader"))["leader"].alias("leader")
    )


def _find_leader_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a batch to the lowest-hash node reachable through that batch's edges."""
    for batch in batches:
        hashes = np.concatenate([batch["node_hash"], batch["neighbour_hash"]])
        sort_indices = np.argsort(hashes)
        # Dictionary encoding indexes nodes by first appearance, which here is ascending hash order.
        endpoints = (
            pa.concat_arrays([batch["node"], batch["neighbour"]])
            .take(sort_indices)
            .dictionary_encode()
        )
        nodes = endpoints.dictionary
        node_indices = np.empty_like(sort_indices)
        node_indices[sort_indices] = endpoints.indices
        node_hashes = np.empty(len(nodes), np.int64)
        node_hashes[node_indices] = hashes
        leader_indices = find_min_reachable_nodes(
            node_indices.reshape(2, -1), len(nodes)
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "hash": node_hashes[leader_indices],
                "leader": nodes.take(leader_indices),
            }
        )


def find_min_reachable_nodes(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index reachable from each node, using hooking and pointer jumping."""
    parents = np.arange(n_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
    return parents


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        edges = (
            edges.join(leaders.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return edges
