"""A compressed set of offsets that supports selecting the k-th member without decompression.

Offsets are split into chunks of 65,536. Each chunk is stored in the smallest of three containers: a sorted array, a
bitmap or a list of runs. See D. Lemire, G. Ssi-Yan-Kai and O. Kaser, *Consistently faster and smaller compressed
bitmaps with Roaring*, 2016.
"""

from bisect import bisect_right
from collections.abc import Iterable

import numpy as np

CHUNK_SIZE = 1 << 16


class ArrayContainer:
    """Container for sparse chunks, stored as a sorted array of members."""

    def __init__(self, mask: np.ndarray):
        self.members = np.flatnonzero(mask).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based ``rank``."""
        return int(self.members[rank])


class BitmapContainer:
    """Container for dense chunks with scattered members, stored as one bit per offset."""

    def __init__(self, mask: np.ndarray):
        packed = np.packbits(mask, bitorder="little").tobytes()
        self.words = np.frombuffer(packed + bytes(-len(packed) % 8), "<u8")

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based ``rank``.

        Locates its word using cumulative popcounts, then clears the lower set bits.
        """
        cumulative_counts = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        word_index = int(cumulative_counts.searchsorted(rank, "right"))
        word = int(self.words[word_index])
        for _ in range(rank - int(cumulative_counts[word_index]) + word.bit_count()):
            word &= word - 1
        return 64 * word_index + (word & -word).bit_length() - 1


class RunContainer:
    """Run-length encoded container that stores each run's first member and the number of preceding members."""

    def __init__(self, mask: np.ndarray):
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        lengths = edges[1::2] - edges[::2]
        self.starts = edges[::2].astype(np.uint16)
        self.before = (np.cumsum(lengths) - lengths).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based ``rank``."""
        run_index = self.before.searchsorted(rank, "right") - 1
        return int(self.starts[run_index]) + rank - int(self.before[run_index])


class BoundarySet:
    """The set of true offsets in a chunked boolean mask. Every chunk but the last must have length ``CHUNK_SIZE``."""

    def __init__(self, chunks: Iterable[np.ndarray]):
        self.keys = []
        self.containers = []
        self.cumulative = [0]
        for key, mask in enumerate(chunks):
            if cardinality := int(np.count_nonzero(mask)):
                n_runs = int(mask[0]) + np.count_nonzero(mask[1:] > mask[:-1])
                byte_sizes = {
                    ArrayContainer: 2 * cardinality,
                    RunContainer: 4 * n_runs,
                    BitmapContainer: 8 * -(-len(mask) // 64),
                }
                self.keys.append(key)
                self.containers.append(min(byte_sizes, key=byte_sizes.get)(mask))
                self.cumulative.append(self.cumulative[-1] + cardinality)

    def __len__(self) -> int:
        return self.cumulative[-1]

    def select(self, rank: int) -> int:
        """Return the offset with the given zero-based ``rank``, locating its container by binary search."""
        if not 0 <= rank < len(self):
            raise IndexError(f"no member {rank} among {len(self)}")
        index = bisect_right(self.cumulative, rank) - 1
        return self.keys[index] * CHUNK_SIZE + self.containers[index].select(
            rank - self.cumulative[index]
        )
