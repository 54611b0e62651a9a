"""Find vector pairs that meet a cosine similarity threshold, pruning most pairs with partial dot products.

Unit vectors are rotated onto their principal axes, and dot products are accumulated a few leading coordinates at a
time. The remaining coordinates contribute at most the product of their norms, so a vector is pruned as soon as none of
its pairs can reach the threshold. See C. Teflioudi and R. Gemulla, *Exact and approximate maximum inner product search
with LEMP*, 2016, and H. Li et al., *FEXIPRO: fast and exact inner product retrieval in recommender systems*,
SIGMOD 2017.
"""

from collections.abc import Iterator

import numpy as np

LEADING_AXES = 16
SUB_BLOCK_ROWS = 512
# Bounds are computed in single precision, whose rounding error is far below this tolerance.
BOUND_TOLERANCE = 1e-3
# Maximum relative rounding error of float16. The dot product of two vectors from ``pack_leading_coordinates`` has an
# error of less than four times this value.
FLOAT16_ROUNDING_ERROR = 2.0**-11


class CosineBounds:
    """Upper bounds on the cosine similarity of unit vectors, computed from any number of leading coordinates."""

    def __init__(self, projected: np.ndarray):
        self.as_rows, self.as_columns = [], []
        start = 0
        stop = LEADING_AXES
        suffix_norms = np.ones(len(projected))
        while start < projected.shape[1]:
            # The dot product of two augmented rows adds this stage's terms and replaces the previous suffix bound.
            coordinates = projected[:, start:stop].astype(np.float64, copy=False)
            prev_suffix_norms = suffix_norms
            suffix_norms = np.sqrt(
                np.maximum(
                    suffix_norms**2 - np.einsum("ij,ij->i", coordinates, coordinates), 0
                )
            )
            self.as_rows.append(
                np.column_stack([coordinates, suffix_norms, prev_suffix_norms]).astype(
                    np.float32
                )
            )
            self.as_columns.append(
                np.column_stack([coordinates, suffix_norms, -prev_suffix_norms]).astype(
                    np.float32
                )
            )
            start, stop = stop, 2 * stop

    def hopeful(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune two index sets to the candidates that may reach the threshold with a vector in the other set.

        The sets must be disjoint or identical. Self-pairs are excluded.
        """
        cutoff = threshold - 1 - BOUND_TOLERANCE
        bounds_minus_one = None
        for left, right in zip(self.as_rows, self.as_columns):
            delta = left[rows] @ right[columns].T
            if bounds_minus_one is None and rows[0] == columns[0]:
                np.fill_diagonal(delta, -np.inf)
            bounds_minus_one = (
                delta if bounds_minus_one is None else bounds_minus_one + delta
            )
            is_candidate = bounds_minus_one.max(axis=1) >= cutoff
            if not is_candidate.any():
                return rows[:0], columns[:0]
            rows = rows[is_candidate]
            bounds_minus_one = bounds_minus_one[is_candidate]
            is_candidate = bounds_minus_one.max(axis=0) >= cutoff
            columns = columns[is_candidate]
            bounds_minus_one = bounds_minus_one[:, is_candidate]
        return rows, columns


class VectorBlock(CosineBounds):
    """Finite, non-zero vectors of equal dimension, prepared for comparison along orthonormal ``axes`` (as columns)."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self.vectors = _rescale(vectors)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        super().__init__(project_onto_axes(axes, self.vectors))

    def links(
        self, row_range: range, column_range: range, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, column indices and a match mask per sub-block. Each match appears once, with row < column.

        Matches are verified against the unprojected vectors in double precision.
        """
        for sub_block in _iter_sub_blocks(row_range, column_range):
            rows, columns = self.hopeful(*sub_block, threshold)
            if len(rows):
                dot_products = self.vectors[rows] @ self.vectors[columns].T
                cosines = dot_products / np.sqrt(
                    np.outer(self.squares[rows], self.squares[columns])
                )
                yield rows, columns, (cosines >= threshold) & (rows[:, None] < columns)


def pack_leading_coordinates(coordinates: np.ndarray) -> list[bytes]:
    """Serialize leading coordinates as float16, rounding towards zero so suffix norms are never underestimated."""
    return [
        prefix.tobytes()
        for prefix in (coordinates * (1 - FLOAT16_ROUNDING_ERROR)).astype(np.float16)
    ]


def may_link(
    packed_prefixes: list[bytes],
    row_range: range,
    column_range: range,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the vectors that may match one in the other range, given ``pack_leading_coordinates`` output."""
    bounds = CosineBounds(
        np.frombuffer(b"".join(packed_prefixes), np.float16).reshape(
            len(packed_prefixes), -1
        )
    )
    is_candidate = np.zeros(len(packed_prefixes), bool)
    for rows, columns in _iter_sub_blocks(row_range, column_range):
        if not (is_candidate[rows].all() and is_candidate[columns].all()):
            is_candidate[
                np.concatenate(
                    bounds.hopeful(
                        rows, columns, threshold - 4 * FLOAT16_ROUNDING_ERROR
                    )
                )
            ] = True
    return is_candidate


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each vector in double precision."""
    rescaled = _rescale(vectors)
    return rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)


def project_onto_axes(axes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Normalize the vectors and project them onto ``axes``. Mismatched dimensions are treated as zero-padded."""
    return normalize_rows(vectors)[:, : len(axes)] @ axes[: vectors.shape[1]]


def _iter_sub_blocks(
    row_range: range, column_range: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sub-blocks of row and column indices that cover every pair with row < column."""
    for row in row_range[::SUB_BLOCK_ROWS]:
        rows = np.arange(row, min(row + SUB_BLOCK_ROWS, row_range.stop))
        for column in range(
            max(column_range.start, row), column_range.stop, SUB_BLOCK_ROWS
        ):
            yield rows, np.arange(
                column, min(column + SUB_BLOCK_ROWS, column_range.stop)
            )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and prevents overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
