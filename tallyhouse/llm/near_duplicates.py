"""Cluster near-duplicate documents without materializing all pairs within a cluster.

1. Exact duplicates collapse into one node with MinHash bands and an odd sketch. Nodes sharing a band share a bucket.
2. Within each block of a bucket, every node selects at most two candidates that pass the sketch filter. The verified
   candidate pairs connect nearly all near-duplicates, at a cost linear in their number.
3. Nodes outside the largest cluster of their bucket ("outsiders") are then compared with the whole bucket, so no edge
   that could merge two clusters is missed. This costs O(outsiders * members) XORs, run in tiles of bounded size. When a
   bucket has many outsiders, e.g. due to a frequent passage, exact shingle counts first prune those with too much
   unique text.
4. Pairs that pass the sketch filter in step 3 are not materialized. Each node is assigned one home block, and work is
   grouped by the block pairs (the ``meeting`` column) that contain a candidate pair. Each group receives the text of
   each relevant node once and returns only a spanning forest of its edges.

Every edge is verified against the full shingle sets. A size-capped Bloom filter keeps non-candidate texts out of the
shuffle.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnull,
    least,
    lit,
    log2,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import dense_ranks, mix64, expand_ranges, run_start_mask
from tallyhouse.llm.batches import map_texts, rebatch_by_key, sanitize_text
from tallyhouse.llm.bloom import build_filters, passing
from tallyhouse.llm.sketches import SUMMARY_SCHEMA, SimilarityConfig
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

BLOCK_ROWS = 256
PROBE_BATCH_SIZE = 128
# Approximate cap on shingles per home block. Blocks of long texts get fewer rows to stay within it.
HOME_BLOCK_SHINGLES = 1 << 20
# The candidate Bloom filter is capped at 64 MB. Above 30 million candidates, more false positives reach the shuffle.
FILTER_BITS_PER_TEXT = 16
MAX_FILTER_BITS = 1 << 29
MAIN_CLASS = -1


def near_duplicate_classes(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals ``doc_id``.
    Null texts and texts without words never match. Rows are clustered by text, even if they share an id. A null id is
    used as the component id only if the cluster has no other. Texts are never truncated, other columns are ignored,
    and empty input gives empty output. ``block_rows`` sets the side length of a tile and does not affect the result.
    """
    clusters = _cluster_texts(docs, resemblance, block_rows).select(
        "digest", "n_shingles", "component_id"
    )
    component = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return lookup_join(
        docs.select("doc_id", _text_digest()), clusters, "digest"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster. Texts without words are always kept.

    A single join resolves most rows. Only ties on both the representative text and id need an aggregation to pick one.
    """
    duplicates = _cluster_texts(docs, resemblance, block_rows).where(
        (col("n_shingles") > 0) & col("has_company")
    )
    rows = docs.select(struct("*").alias("row"), _text_digest())
    is_leader = col("leads")
    is_tied = col("is_tied")
    is_candidate = _might_contain_digest(duplicates)
    duplicates = duplicates.hint("shuffle_hash")
    candidates = materialize(rows.where(is_candidate))
    joined = lookup_join(
        candidates,
        duplicates.select(
            "digest", "component_id", (is_leader & ~is_tied).alias("wins")
        ),
        "digest",
    )
    retained = joined.where(
        isnull("wins") | col("wins") & col("row.doc_id").eqNullSafe(col("component_id"))
    )
    tied = lookup_join(
        candidates,
        duplicates.where(is_leader & is_tied).select("digest"),
        "digest",
        "inner",
    )
    first_row = min_by(
        "row",
        struct(col("row.doc_id").isNull(), "row.doc_id", xxhash64(to_json("row"))),
    )
    parts = (
        rows.where(~is_candidate),
        retained,
        tied.groupBy("digest").agg(first_row.alias("row")),
    )
    return reduce(DataFrame.union, (part.select("row.*") for part in parts))


def _text_digest() -> Column:
    """Return a 128-bit digest of the ``text`` column."""
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32)).alias("digest")


def _might_contain_digest(texts: DataFrame) -> Column:
    """Return a predicate that tests ``digest`` against a Bloom filter of the digests in ``texts``."""
    n_bits = min(texts.count() * FILTER_BITS_PER_TEXT, MAX_FILTER_BITS)
    key = xxhash64("digest")
    (bloom,) = build_filters(
        texts.select(lit(0).alias("filter"), key.alias("key")), [n_bits]
    )
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom)

    def might_contain(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[passing(bloom_broadcast.value, keys.to_numpy().view(np.uint64))] = True
        return pa.array(mask)

    return arrow_udf(might_contain, "boolean")(key)


def _cluster_texts(
    docs: DataFrame, resemblance: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return each distinct text's cluster, flagging cluster representatives (``leads``) and multi-row clusters."""
    nodes = materialize(_build_nodes(docs, resemblance))
    labels = _find_components(docs, nodes, resemblance, block_rows)
    labeled_nodes = nodes.select("node", "first_id").join(labels, "node")
    leader = F.min(struct(col("first_id").isNull(), "first_id", "node")).alias("leader")
    leaders = lookup_join(
        labels, labeled_nodes.groupBy("component").agg(leader), "component"
    )
    return materialize(
        nodes.join(leaders, "node", "left").select(
            "digest",
            "n_shingles",
            "is_tied",
            coalesce("leader.first_id", "first_id").alias("component_id"),
            (coalesce("leader.node", "node") == col("node")).alias("leads"),
            (col("component").isNotNull() | (col("copies") > 1)).alias("has_company"),
        )
    )


def _build_nodes(docs: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Build one node per distinct text. ``is_tied`` is true if multiple copies share the smallest id."""
    summaries = docs.select(
        "doc_id",
        _text_digest(),
        map_texts(resemblance.summarizer, SUMMARY_SCHEMA, "text").alias("summary"),
    )
    row_id = col("place")
    first_row_id, last_row_id = (
        min_by(row_id, struct(isnull("doc_id"), "doc_id", order))
        for order in (row_id, -row_id)
    )
    texts = (
        summaries.withColumn("place", monotonically_increasing_id())
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            (first_row_id != last_row_id).alias("is_tied"),
            any_value("summary").alias("summary"),
        )
    )
    return texts.select(
        monotonically_increasing_id().alias("node"), "*", "summary.*"
    ).drop("summary")


def _find_components(
    docs: DataFrame, nodes: DataFrame, resemblance: SimilarityConfig, block_rows: int
) -> DataFrame:
    members = materialize(_find_shared_buckets(nodes))
    candidates = materialize(
        nodes.drop("bands").join(members.select("node").distinct(), "node")
    )
    sketches = candidates.select("node", "n_shingles", "sketch")
    prefiltered_docs = docs.select(sanitize_text().alias("text"), _text_digest()).where(
        _might_contain_digest(candidates)
    )
    texts = prefiltered_docs.groupBy("digest").agg(any_value("text").alias("text"))
    texts = materialize(
        texts.join(candidates.hint("shuffle_hash"), "digest").select("node", "text")
    )

    scored_pairs = _select_best_candidates(
        _build_diagonal_tiles(members, sketches, block_rows), resemblance
    )
    neighbours = array(
        F.min("neighbour"), max_by("neighbour", struct("estimate", "neighbour"))
    )
    candidate_pairs = scored_pairs.groupBy("node").agg(
        explode(array_distinct(neighbours)).alias("neighbour")
    )
    labels = connected_components(_verify_pairs(candidate_pairs, texts, resemblance))

    labeled_members = members.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    mixed = materialize(_find_multi_class_buckets(labeled_members))
    is_oversized = col("outsiders") > block_rows
    if not mixed.where(is_oversized).isEmpty():
        pruned = _find_multi_class_buckets(
            _filter_linkable_members(mixed.where(is_oversized), texts, resemblance)
        )
        mixed = materialize(mixed.where(~is_oversized).union(pruned))
    node_blocks = materialize(_assign_home_blocks(sketches, mixed, block_rows))
    replicas = _replicate_to_block_pairs(
        _outsider_tiles(mixed, node_blocks.drop("component"), block_rows), resemblance
    )
    cross_cluster_edges = _meet(
        lookup_join(replicas, node_blocks.join(texts, "node"), "node", "inner"),
        resemblance,
    )
    return connected_components(cross_cluster_edges.union(labels))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    entries = nodes.select(explode("bands").alias("bucket"), "node")
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("first_node")
    )
    return lookup_join(entries, buckets.where(col("size") > 1), "bucket", "inner")


def _assign_blocks(size: Column, block_rows: int) -> tuple[Column, Column]:
    """Hash-partition ``size`` nodes of a bucket into blocks. Return the node's block index and all block indices."""
    n_blocks = ceil(size / block_rows)
    return pmod(xxhash64("bucket", "node"), n_blocks), sequence(lit(0), n_blocks - 1)


def _tile_assignment(
    row: Column, column: Column, is_probe: bool, is_target: bool
) -> Column:
    tile = xxhash64("bucket", row, column)
    return struct(
        tile.alias("tile"),
        lit(is_probe).alias("is_probe"),
        lit(is_target).alias("is_target"),
    )


def _build_diagonal_tiles(
    members: DataFrame, sketches: DataFrame, block_rows: int
) -> DataFrame:
    """Build one tile per block of a bucket. The bucket's first node is replicated to every tile to connect them."""
    node_block, all_blocks = _assign_blocks(col("size"), block_rows)
    blocks = when(col("node") == col("first_node"), all_blocks).otherwise(
        array(node_block)
    )
    assignments = transform(
        blocks, lambda block: _tile_assignment(block, block, True, True)
    )
    return members.join(sketches, "node").select(
        *sketches.columns, col("node").alias("rank"), inline(assignments)
    )


def _find_multi_class_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with the bucket's size, largest cluster and outsider count."""
    size = F.sum("count")
    largest_cluster = F.max(struct("count", "component"))["component"]
    cluster_counts = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = cluster_counts.agg(
        size.alias("size"),
        largest_cluster.alias("main"),
        (size - F.max("count")).alias("outsiders"),
    )
    return lookup_join(
        members.select("bucket", "node", "component"),
        buckets.where("outsiders > 0"),
        "bucket",
        "inner",
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Keep members that could still reach the Jaccard threshold with another cluster in their bucket.

    A shingle is private if it occurs in only one cluster, so it adds to the union but not the intersection of any
    cross-cluster pair. The bucket's minimum private count is a lower bound for the other member of the pair.
    """
    hashes = map_texts(
        lambda: lambda text: resemblance.shingle_hashes(text).view(np.int64),
        "array<bigint>",
        "text",
    )
    member_texts = texts.join(members.select("node", "component").distinct(), "node")
    shingles = member_texts.select(
        "node", "component", explode(hashes).alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    counts = (
        lookup_join(shingles, shingle_flags.where("is_common"), "shingle")
        .groupBy("node")
        .agg(
            count("is_common").alias("common"),
            count_if(isnull("is_common")).alias("private"),
        )
    )
    member_counts = materialize(members.join(counts, "node"))
    min_private = member_counts.groupBy("bucket").agg(F.min("private").alias("fewest"))
    min_union_size = col("common") + col("private") + col("fewest")
    return lookup_join(member_counts, min_private, "bucket").where(
        100 * col("common") >= resemblance.percent * min_union_size
    )


def _outsider_tiles(
    mixed: DataFrame, sketches: DataFrame, block_rows: int
) -> DataFrame:
    """Build tiles pairing each block of a bucket's outsiders with each block of all its members."""
    is_outsider = col("component") != col("main")
    node_row, rows = _assign_blocks(col("outsiders"), block_rows)
    node_column, columns = _assign_blocks(col("size"), block_rows)
    target_tiles = transform(
        rows, lambda row: _tile_assignment(row, node_column, False, True)
    )
    probe_tiles = transform(
        columns, lambda column: _tile_assignment(node_row, column, True, False)
    )
    assignments = when(is_outsider, concat(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    rank = when(is_outsider, col("component")).otherwise(MAIN_CLASS)
    return mixed.join(sketches, "node").select(
        *sketches.columns, rank.alias("rank"), inline(assignments)
    )


def _select_best_candidates(
    tiles: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """For each probe in a tile, select the lowest-ranked and the most similar target that pass the sketch filter."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, pairs, distances in _screen_pairs(batches, resemblance):
            estimates = resemblance.estimate(
                distances, rows["n_shingles"].to_numpy()[pairs]
            )
            probe_starts = np.flatnonzero(run_start_mask(pairs[0]))
            selected = np.union1d(
                probe_starts, np.lexsort((-estimates, pairs[0]))[probe_starts]
            )
            endpoints = rows["node"].to_numpy()[pairs[:, selected]]
            yield pa.record_batch(
                [*endpoints, estimates[selected]], ["node", "neighbour", "estimate"]
            )

    return _partition_by_tile(tiles).mapInArrow(
        select_candidates, "node long, neighbour long, estimate double"
    )


def _assign_home_blocks(
    sketches: DataFrame, mixed: DataFrame, block_rows: int
) -> DataFrame:
    """Add each node's ``component`` and ``home``, a block of its largest bucket, to co-locate similar texts."""
    largest_bucket = F.max(struct("size", "bucket")).alias("largest")
    nodes = sketches.join(
        mixed.groupBy("node", "component").agg(largest_bucket), "node"
    )
    block_size = least(
        lit(block_rows),
        ceil(HOME_BLOCK_SHINGLES / F.pow(2.0, ceil(log2("n_shingles")))),
    )
    block = pmod(xxhash64("node"), ceil(col("largest.size") / block_size))
    return nodes.withColumn("home", xxhash64("largest.bucket", block_size, block)).drop(
        "largest"
    )


def _replicate_to_block_pairs(
    tiles: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Emit each ``node`` once per home block pair (``meeting``) where it has a candidate passing the sketch filter."""

    def assign_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, pairs, _ in _screen_pairs(batches, resemblance):
            block_pair_keys = (
                mix64(rows["home"].to_numpy().view(np.uint64)[pairs])
                .sum(axis=0)
                .view(np.int64)
            )
            replicas = pa.table(
                {
                    "meeting": np.tile(block_pair_keys, 2),
                    "node": rows["node"].to_numpy()[pairs].ravel(),
                }
            )
            yield from replicas.group_by(
                replicas.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        _partition_by_tile(tiles)
        .mapInArrow(assign_block_pairs, "meeting long, node long")
        .distinct()
    )


def _meet(guests: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return verified edges that merge all matching clusters within each block pair, at most one per input row."""

    def build_spanning_forest(rows: pa.Table) -> pa.Table:
        nodes, sizes, blocks, labels = np.stack(
            [rows[name] for name in ("node", "n_shingles", "home", "component")]
        )
        shingle_sets, bitmaps = resemblance.shingle_sets(
            text.as_py() for text in rows["text"]
        ), _unpack_sketches(rows)
        bounds = np.cumsum([len(shingles) for shingles in shingle_sets])
        edges = []
        shingle_sets, in_probe = np.split(
            dense_ranks(np.concatenate(shingle_sets)), bounds[:-1]
        ), np.zeros(bounds[-1], bool)
        for probe, shingles in enumerate(shingle_sets):
            targets = np.flatnonzero(
                (blocks[:probe] != blocks[probe]) | (blocks == blocks[probe]).all()
            )
            pairs = np.stack([np.full_like(targets, probe), targets])
            in_probe[shingles] = True
            for target in targets[
                resemblance.may_link(_hamming_distances(bitmaps, pairs), sizes[pairs])
            ]:
                if labels[target] != labels[probe]:
                    if resemblance.is_link(
                        np.count_nonzero(in_probe.take(shingle_sets[target])),
                        len(shingles) + len(shingle_sets[target]),
                    ):
                        labels[labels == labels[target]] = labels[probe]
                        edges.append((probe, target))
            in_probe[shingles] = False
        return pa.table(
            list(nodes[np.array(edges, int).reshape(-1, 2).T]), ["node", "neighbour"]
        )

    return guests.groupBy("meeting").applyInArrow(
        build_spanning_forest, "node long, neighbour long"
    )


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition("tile").sortWithinPartitions("tile", "rank")


def _screen_pairs(
    batches: Iterator[pa.RecordBatch], resemblance: SimilarityConfig
) -> Iterator[tuple]:
    """Yield batches of whole tiles, (probe, lower-ranked target) pairs passing the sketches, and Hamming distances."""
    for rows in rebatch_by_key(batches, "tile"):
        sizes = rows["n_shingles"].to_numpy()
        bitmaps = _unpack_sketches(rows)
        for pairs in _tile_pairs(rows):
            distances = _hamming_distances(bitmaps, pairs)
            is_candidate = resemblance.may_link(distances, sizes[pairs])
            yield rows, pairs[:, is_candidate], distances[is_candidate]


def _unpack_sketches(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(
        len(rows), -1
    )


def _hamming_distances(bitmaps: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps[pairs[0]] ^ bitmaps[pairs[1]]).sum(axis=1)


def _tile_pairs(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays of (probe, target) row indices, for up to ``PROBE_BATCH_SIZE`` probes at a time."""
    is_probe, is_target = (
        rows[name].to_numpy(zero_copy_only=False) for name in ("is_probe", "is_target")
    )
    is_tile_start = run_start_mask(rows["tile"].to_numpy())
    is_rank_start = is_tile_start | run_start_mask(rows["rank"].to_numpy())
    targets = np.flatnonzero(is_target)
    target_offsets = np.cumsum(is_target) - is_target
    starts, stops = (
        np.maximum.accumulate(target_offsets * is_start)
        for is_start in (is_tile_start, is_rank_start)
    )
    probes = np.flatnonzero(is_probe & (stops > starts))
    for offset in range(0, len(probes), PROBE_BATCH_SIZE):
        probe_batch = probes[offset : offset + PROBE_BATCH_SIZE]
        probe_indices, target_indices = expand_ranges(
            starts[probe_batch], stops[probe_batch]
        )
        yield np.stack([probe_batch[probe_indices], targets[target_indices]])


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    text_pairs = lookup_join(
        lookup_join(pairs, texts.toDF("neighbour", "other"), "neighbour", "inner"),
        texts,
        "node",
        "inner",
    )
    is_match = map_texts(lambda: resemblance.links, "boolean", "text", col("other"))
    return text_pairs.where(is_match).select("node", "neighbour")
