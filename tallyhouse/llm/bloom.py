"""Blocked Bloom filters: each key maps to one cache line and sets one bit in each of its eight words.

See F. Putze, P. Sanders and J. Singler, *Cache-, hash- and space-efficient Bloom filters*, WEA 2007.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from tallyhouse.llm.arrays import GOLDEN_GAMMA, mix64

LANES = 8
BLOCK_BITS = 64 * LANES


def build_filters(keys: DataFrame, n_bits: Sequence[float]) -> list[bytes]:
    """Build Bloom filters of the given sizes from rows with a 64-bit ``key`` and a ``filter`` index.

    At 24 bits per key, the false positive rate is about 1 in 10,000. Bits are merged per block with map-side
    aggregation, so no task needs all keys of a filter and only the filters themselves are collected.
    """
    block_counts = np.maximum(np.ceil(np.array(n_bits) / BLOCK_BITS), 1).astype(
        np.uint64
    )
    block_offsets = np.cumulative_sum(
        block_counts, dtype=np.int64, include_initial=True
    )
    lane_cols = [f"lane_{n}" for n in range(LANES)]

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filter_ids = batch["filter"].to_numpy()
            blocks, patterns = _locate(
                batch["key"].to_numpy().view(np.uint64), block_counts[filter_ids]
            )
            masks = (
                _lane_bit_mask(patterns, lane).view(np.int64) for lane in range(LANES)
            )
            yield pa.record_batch(
                [block_offsets[filter_ids] + blocks, *masks], ["block", *lane_cols]
            )

    block_masks = keys.select("filter", "key").mapInArrow(
        compute_bit_masks, ", ".join(f"{name} long" for name in ("block", *lane_cols))
    )
    merged = (
        block_masks.groupBy("block")
        .agg(*(bit_or(lane).alias(lane) for lane in lane_cols))
        .toArrow()
    )
    words = np.zeros((block_offsets[-1], LANES), np.int64)
    for lane, name in enumerate(lane_cols):
        words[merged["block"].to_numpy(), lane] = merged[name].to_numpy()
    return [blocks.tobytes() for blocks in np.split(words, block_offsets[1:-1])]


def passing(bloom: bytes, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned keys that may be in the filter. Each probe stops at the first unset bit."""
    words = np.frombuffer(bloom, np.uint64)
    indices = np.arange(len(keys))
    blocks, patterns = _locate(keys, len(words) // LANES)
    for lane in range(LANES):
        hits = np.flatnonzero(
            words[blocks * LANES + lane] & _lane_bit_mask(patterns, lane) != 0
        )
        indices = indices[hits]
        blocks = blocks[hits]
        patterns = patterns[hits]
        if not len(indices):
            break
    return indices


def _locate(
    keys: np.ndarray, n_blocks: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's block index and the pattern encoding its bit position in each lane."""
    hashes = mix64(keys)
    return ((hashes >> 32) * n_blocks >> 32).view(np.int64), hashes * GOLDEN_GAMMA >> 16


def _lane_bit_mask(patterns: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << (patterns >> 6 * lane & 63)
