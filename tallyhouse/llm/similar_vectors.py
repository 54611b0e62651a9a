"""Cluster near-duplicate embeddings, counting all similar pairs (links) without materializing them.

1. Exact duplicates are collapsed into one weighted node, and the principal axes are computed from the second moments of
   all nodes.
2. Nodes are sorted along the first axis and split into equal-sized blocks. Linked unit vectors are within
   sqrt(2 - 2 cos) of each other on any axis, so each block is paired only with the band of blocks within that distance.
   Each pair of blocks is a tile.
3. Initially only each node's ``head`` (its leading coordinates in half precision) is shuffled to the tiles. Bounds
   computed from these prune nearly all unrelated nodes, and full vectors are shuffled only for the remaining
   candidates. Tiles with many candidates are split.
4. Each tile is compared in one task using ``cosine.VectorBlock``. Regardless of the number of links, it emits one row
   per linked node, with the total weight of its neighbours and the representative of its component within the tile.
5. The weights are summed, and connected components over the node-to-representative edges give the clusters.

The search finds every link. The trade-off is that vectors without a dominant direction produce a wide band, where the
number of tiles is quadratic in the number of blocks.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.exact import null_to_zero, int_divide
from tallyhouse.llm.cosine import (
    LEADING_AXES,
    BOUND_TOLERANCE,
    VectorBlock,
    project_onto_axes,
    may_link,
    pack_leading_coordinates,
    normalize_rows,
)
from tallyhouse.operators.components import (
    connected_components,
    find_min_reachable_nodes,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import number_rows
from tallyhouse.sources.scratch import materialize

THRESHOLD = 0.95
BLOCK_ROWS = 65_536
# Limit each block to 32 MB of doubles, so blocks of high-dimensional vectors have fewer rows.
BLOCK_VALUES = 1 << 22
# Limit the broadcast axes to 8 MB. Further dimensions are not rotated but still count towards the suffix norms.
MAX_ROTATED_DIMENSIONS = 1024
# Target squared distance between the heads of unrelated vectors, as a multiple of the maximum for linked vectors.
HEAD_MARGIN = 8
TILE_KEY = ("size", "low_block", "high_block")
SCREENED_SCHEMA = "node long, block long, size int, low_block long, high_block long, rank long, opposite long"


class Spectrum(NamedTuple):
    """Orthonormal ``axes`` as columns, and the mean fraction of a unit vector's squared norm on each (``shares``)."""

    axes: np.ndarray
    shares: np.ndarray

    def head_size(self, threshold: float) -> int:
        """Return the number of leading axes needed to separate unrelated vectors.

        The first axis's contribution is ignored, because all vectors may have the same coordinate on it.
        """
        n_extra_axes = (
            np.searchsorted(np.cumsum(self.shares[1:]), HEAD_MARGIN * (1 - threshold))
            + 1
        )
        return min(max(1 + int(n_extra_axes), LEADING_AXES), len(self.shares))


def similar_vector_classes(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    block_rows: int | None = None,
    column: str = "embedding",
) -> DataFrame:
    """Cluster similar vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their cosine similarity is at least ``threshold``. ``n_links`` is the row's number of links,
    ``component_id`` is the smallest id in its connected component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors of
    different dimensions. Duplicate rows are treated like any other duplicate vectors. ``component_id`` is null only if
    the cluster has no non-null id. Other columns are ignored, and empty input gives empty output.

    Results do not depend on ``block_rows``. It defaults to the largest block size that still gives every core a tile,
    capped at ``BLOCK_ROWS``.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_valid = forall(column, lambda x: F.abs(x) < math.inf) & exists(
        column, lambda x: x != 0
    )
    rows = vectors.select("vec_id", when(is_valid, col(column)).alias("vector"))
    by_vector = rows.dropna(subset=["vector"]).groupBy("vector")
    deduplicated = by_vector.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        deduplicated.select(
            monotonically_increasing_id().alias("node"), _vector_digest(), "*"
        )
    )

    linked_nodes = _find_linked_nodes(nodes, threshold, block_rows)
    labels = connected_components(linked_nodes.select("node", "neighbour"), stored=True)
    component_ids = (
        nodes.join(labels, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    clusters = (
        nodes.join(
            linked_nodes.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(lookup_join(labels, component_ids, "component"), "node", "left")
        .select(
            "digest",
            "component_id",
            "first_id",
            (null_to_zero("partners") + col("copies") - 1).alias("n_links"),
        )
    )
    component = coalesce("component_id", "first_id", "vec_id")
    return lookup_join(
        rows.select("vec_id", _vector_digest()), clusters, "digest"
    ).select(
        "vec_id",
        null_to_zero("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def compute_principal_axes(rows: DataFrame) -> Spectrum:
    """Compute the principal axes of the normalized ``vector`` column, in descending order of eigenvalue.

    The moments are not centred, because cosine similarity is only preserved by rotation about the origin.
    """
    count, max_dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = min(max_dimensions or 1, MAX_ROTATED_DIMENSIONS)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            for _, matrix in _group_by_dimension(batch["vector"]):
                truncated = normalize_rows(matrix)[:, :width]
                sums[: truncated.shape[1], : truncated.shape[1]] += (
                    truncated.T @ truncated
                )
        cells = np.flatnonzero(np.tril(sums))
        yield pa.record_batch({"cell": cells, "moment": sums.ravel()[cells]})

    partial_sums = rows.mapInArrow(
        compute_partition_moments, "cell long, moment double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.bincount(
        totals["cell"].to_numpy(), totals["moment"].to_numpy(), width * width
    )
    eigenvalues, axes = np.linalg.eigh(moments.reshape(width, width) / max(count, 1))
    return Spectrum(axes[:, ::-1].copy(), eigenvalues[::-1])


def _vector_digest() -> Column:
    """Return a 128-bit hash of the ``vector`` column for use as a join key."""
    return array(*(xxhash64(lit(seed), "vector") for seed in (1, 2))).alias("digest")


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and a matrix of the matching vectors for each distinct dimension."""
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        yield sizes == size, vectors.filter(sizes == size).flatten().to_numpy().reshape(
            -1, size
        )


def _find_linked_nodes(
    nodes: DataFrame, threshold: float, block_rows: int | None
) -> DataFrame:
    """Assign nodes to tiles, prune those that cannot link, and return the ``_compare`` results for all tiles."""
    sc = nodes.sparkSession.sparkContext
    spectrum = compute_principal_axes(nodes.select("vector"))
    axes = sc.broadcast(spectrum.axes)
    n_cores = sc.defaultParallelism
    min_blocks = math.ceil(math.sqrt(2 * n_cores))
    block_rows = block_rows or min(nodes.count() // min_blocks + 1, BLOCK_ROWS)
    rows_per_block = least(
        lit(block_rows), ceil(BLOCK_VALUES / greatest("size", lit(len(spectrum.axes))))
    )
    projected = number_rows(
        _project_leading_coordinates(nodes, axes, spectrum.head_size(threshold)),
        ["size"],
        ["lead", "node"],
        "place",
    )
    blocked = projected.withColumn(
        "block", int_divide(col("place") - 1, rows_per_block)
    )
    bands = materialize(
        _compute_block_bands(blocked, math.sqrt(2 - 2 * threshold) + BOUND_TOLERANCE)
    )

    # Tiles are compute-heavy relative to their size in bytes, so set the partition count to stop AQE coalescing them.
    n_tiles = bands.agg(F.sum(col("last") - col("block") + 1)).first()[0] or 1
    n_partitions = min(2 * n_tiles, 16 * n_cores)
    tiles = _replicate_to_tiles(
        lookup_join(blocked, bands, ["size", "block"], "inner"), "head"
    )
    candidates = materialize(
        _screen_candidates(tiles.repartition(n_partitions, *TILE_KEY), threshold)
    )
    vector_tiles = _replicate_to_tiles(
        _split_into_sub_blocks(candidates, min_blocks).join(nodes, "node"),
        "copies",
        "vector",
    )
    linked_nodes = materialize(
        _compare(
            vector_tiles.repartition(n_partitions + 2 * n_cores, *TILE_KEY),
            axes,
            threshold,
        )
    )
    axes.destroy()
    return linked_nodes


def _project_leading_coordinates(
    nodes: DataFrame, axes: Broadcast, head_size: int
) -> DataFrame:
    """Return each node's dimension (``size``), first projected coordinate (``lead``) and packed ``head``."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, matrix in _group_by_dimension(batch["vector"]):
                leading = project_onto_axes(axes.value[:, :head_size], matrix)
                node_batch = batch.select(["node", "size"]).filter(mask)
                yield node_batch.append_column("lead", leading[:, 0]).append_column(
                    "head", pa.array(pack_leading_coordinates(leading))
                )

    nodes_with_size = nodes.select("node", F.size("vector").alias("size"), "vector")
    return nodes_with_size.mapInArrow(
        project_batches, "node long, size int, lead double, head binary"
    )


def _replicate_to_tiles(nodes: DataFrame, *columns: str) -> DataFrame:
    """Replicate each node and the given columns to every tile that pairs its ``block`` with a block in its band."""
    replicated = nodes.withColumn("partner", explode(sequence("first", "last")))
    block_pair = least("block", "partner").alias("low_block"), greatest(
        "block", "partner"
    ).alias("high_block")
    return replicated.select("node", *columns, "block", "size", *block_pair)


def _compute_block_bands(blocked: DataFrame, max_distance: float) -> DataFrame:
    """Find the ``first`` and ``last`` block within ``max_distance`` of each block.

    The window processes only two rows per block.
    """
    endpoints = [
        struct(position.alias("at"), lit(is_end).alias("is_far_end"))
        for position, is_end in (
            (F.min("lead"), False),
            (F.max("lead") + max_distance, True),
        )
    ]
    events = (
        blocked.groupBy("size", "block")
        .agg(array(*endpoints).alias("ends"))
        .select("size", "block", inline("ends"))
    )
    sweep_window = Window.partitionBy("size").orderBy("at", "is_far_end", "block")
    n_started, n_ended = (
        count_if(col("is_far_end") == is_end).over(sweep_window)
        for is_end in (False, True)
    )
    bounds = events.withColumns({"first": n_ended, "last": n_started - 1})
    return bounds.groupBy("size", "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _split_tile(tile: pa.Table) -> tuple[pa.Table, range, range]:
    """Return the sorted tile and the row ranges of its two blocks, which may be the same block."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    blocks = tile["block"].to_numpy()
    return (
        tile,
        range(blocks.searchsorted(blocks[0], "right")),
        range(blocks.searchsorted(blocks[-1]), len(tile)),
    )


def _screen_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Filter each tile to the nodes whose leading coordinates do not rule out a link.

    ``rank`` is the candidate's index within its block, and ``opposite`` is the candidate count in the paired block.
    """

    def screen_tile(tile: pa.Table) -> pa.Table:
        tile, left_rows, right_rows = _split_tile(tile)
        candidates = tile.filter(
            may_link(tile["head"].to_pylist(), left_rows, right_rows, threshold)
        ).drop_columns("head")
        blocks = np.unique_all(candidates["block"].to_numpy())
        ranked = candidates.append_column(
            "rank",
            pa.array(
                np.arange(len(candidates)) - blocks.indices[blocks.inverse_indices]
            ),
        )
        return ranked.append_column(
            "opposite", pa.array(blocks.counts[::-1][blocks.inverse_indices])
        )

    return tiles.groupBy(*TILE_KEY).applyInArrow(screen_tile, SCREENED_SCHEMA)


def _split_into_sub_blocks(candidates: DataFrame, n_parts: int) -> DataFrame:
    """Split each side of a tile into sub-blocks of at most about ``1 / n_parts`` of all candidate rows.

    ``first`` and ``last`` give the range of sub-blocks on the other side of the tile.
    """
    sub_block_rows = lit(candidates.count() // n_parts + 1)
    first = (col("low_block") + col("high_block") - col("block")) * n_parts
    return candidates.select(
        "node",
        "size",
        (col("block") * n_parts + int_divide("rank", sub_block_rows)).alias("block"),
        first.alias("first"),
        (first + int_divide(col("opposite") - 1, sub_block_rows)).alias("last"),
    )


def _compare(tiles: DataFrame, axes: Broadcast, threshold: float) -> DataFrame:
    """Compare full vectors and return one row per linked node in each tile.

    ``partners`` counts the node's neighbours including their duplicates, and ``neighbour`` is the first node of its
    connected component within the tile.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile, left_rows, right_rows = _split_tile(tile)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        ((_, matrix),) = _group_by_dimension(tile["vector"].combine_chunks())
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for rows, columns, is_link in VectorBlock(matrix, axes.value).links(
            left_rows, right_rows, threshold
        ):
            link_counts[rows] += is_link @ copies[columns]
            link_counts[columns] += copies[rows] @ is_link
            row_idx, col_idx = np.nonzero(
                is_link & (roots[rows][:, None] != roots[columns])
            )
            if len(row_idx):
                roots = find_min_reachable_nodes(
                    roots[np.stack([rows[row_idx], columns[col_idx]])], len(tile)
                )[roots]
        linked = np.flatnonzero(link_counts)
        return pa.table(
            {
                "node": nodes[linked],
                "neighbour": nodes[roots[linked]],
                "partners": link_counts[linked],
            }
        )

    return tiles.groupBy(*TILE_KEY).applyInArrow(
        compare_tile, "node long, neighbour long, partners long"
    )
