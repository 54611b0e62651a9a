"""Sparse logistic regression using follow-the-regularised-leader (FTRL) with iterative parameter mixing across shards.

See H. B. McMahan et al., *Ad click prediction: a view from the trenches*, KDD 2013, and R. McDonald, K. Hall and
G. Mann, *Distributed training strategies for the structured perceptron*, NAACL 2010.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from tallyhouse.llm.arrays import expand_ranges
from tallyhouse.llm.batches import sanitize_text

# The distinct indices of a vector's non-zero entries, and their values.
SparseVector = tuple[np.ndarray, np.ndarray]
# Factory called once per task. Returns a function that extracts features from a text.
Vectorizer = Callable[[], Callable[[str], SparseVector]]


class Support(NamedTuple):
    """The CSR sparsity pattern of the weights. Each feature has a contiguous range of (feature, output) *cells*."""

    offsets: np.ndarray
    outputs: np.ndarray
    n_outputs: int

    @classmethod
    def of(
        cls, features: np.ndarray, outputs: np.ndarray, n_features: int, n_outputs: int
    ) -> "Support":
        """Build a support from distinct (feature, output) pairs, with one cell per pair."""
        offsets = np.cumulative_sum(
            np.bincount(features, minlength=n_features), include_initial=True
        )
        return cls(
            offsets,
            outputs[np.lexsort((outputs, features))].astype(np.int32),
            n_outputs,
        )

    def spread(self, indices: np.ndarray, values: np.ndarray) -> SparseVector:
        """Expand a sparse vector indexed by feature into one indexed by cell."""
        range_indices, cells = expand_ranges(
            self.offsets.take(indices), self.offsets.take(indices + 1)
        )
        return cells, values.take(range_indices)

    def logits(self, cells: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Sum the given cells' terms by output."""
        return np.bincount(self.outputs.take(cells), terms, self.n_outputs)


def logits_to_probabilities(logits: np.ndarray) -> np.ndarray:
    """Apply the sigmoid to a single logit, or softmax to multiple logits, along the last axis."""
    return (1 + np.tanh(logits / 2)) / 2 if logits.shape[-1] == 1 else softmax(logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Return the probabilities of mutually exclusive classes along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def normalize_with_intercept(
    indices: np.ndarray, values: np.ndarray, intercept: int
) -> SparseVector:
    """L2-normalize a sparse vector and append a constant 1 at index ``intercept``."""
    normalized = values / (np.linalg.norm(values) or 1)
    return np.append(indices, intercept).astype(np.int32), np.append(
        normalized, 1
    ).astype(np.float32)


def dot(vector: SparseVector, weights: np.ndarray) -> np.ndarray:
    """Compute the logits of a sparse vector, reading only the weights of its non-zero features."""
    indices, values = vector
    return values @ weights.take(indices, axis=0)


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for FTRL-Proximal with per-coordinate learning rates and an elastic-net penalty.

    In each of the ``rounds``, every shard of about ``shard_rows`` examples starts from the global state and updates it
    one example at a time. Smaller datasets get up to ``max_passes`` passes so that they also converge.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    rounds: int = 2
    shard_rows: int = 2500
    max_passes: int = 10

    def fit(
        self,
        examples: DataFrame,
        vectorizer: Vectorizer,
        n_features: int,
        n_outputs: int,
    ) -> np.ndarray:
        """Train on examples with a ``text`` and an array ``target``, returning one row of weights per feature.

        The model is binary with one output and multinomial with several. Empty input gives all-zero weights. Only the
        fixed-size state is broadcast or collected. The result does not depend on the input partitioning.
        """
        return self._train(
            examples, vectorizer, np.zeros((n_features, 2, n_outputs), np.float32), None
        )

    def fit_sparse(
        self, examples: DataFrame, vectorizer: Vectorizer, support: Support
    ) -> np.ndarray:
        """Like ``fit``, but for many classes: returns one weight per cell, and ``target`` holds the class index."""
        return self._train(
            examples,
            vectorizer,
            np.zeros((len(support.outputs), 2), np.float32),
            support,
        )

    def _train(
        self,
        examples: DataFrame,
        vectorizer: Vectorizer,
        state: np.ndarray,
        support: Support | None,
    ) -> np.ndarray:
        if not (n_examples := examples.count()):
            return self._weights(state)
        n_shards = math.ceil(n_examples / self.shard_rows)
        passes = sequence(
            lit(1), lit(min(math.ceil(self.shard_rows / n_examples), self.max_passes))
        )
        shards = (
            examples.select(
                sanitize_text().alias("text"), "target", explode(passes).alias("pass")
            )
            .withColumn("shard", pmod(xxhash64("text"), lit(n_shards)))
            .repartition(4 * n_shards, "shard")
            .sortWithinPartitions("shard", "pass", xxhash64("pass", "text", "target"))
            .select("shard", "text", col("target").cast("array<float>"))
        )
        for _ in range(self.rounds):
            deltas = self._round(shards, vectorizer, state, support)
            state.ravel()[deltas["cell"].to_numpy()] += (
                deltas["change"].to_numpy() / n_shards
            )
        return self._weights(state)

    def _round(
        self,
        shards: DataFrame,
        vectorizer: Vectorizer,
        state: np.ndarray,
        support: Support | None,
    ) -> pa.Table:
        """Run one training round and return the state deltas summed over all shards.

        Features are several times larger than their text, so they are computed on the fly and never cached.
        """
        state_bc = shards.sparkSession.sparkContext.broadcast(
            (state, support and tuple(support))
        )

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vectorize, (global_state, support_fields) = vectorizer(), state_bc.value
            update = (
                partial(self.update_sparse, Support(*support_fields))
                if support_fields
                else self.update
            )
            for _, shard in groupby(
                (row for batch in batches for row in zip(*batch.columns)),
                lambda row: row[0],
            ):
                local_state = global_state.copy()
                for _, text, target in shard:
                    update(
                        local_state, *vectorize(text.as_py()), target.values.to_numpy()
                    )
                deltas = (local_state - global_state).ravel()
                yield pa.record_batch(
                    {"cell": np.flatnonzero(deltas), "change": deltas[deltas != 0]}
                )

        deltas = shards.mapInArrow(train_partition, "cell long, change float")
        return deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()

    def update(
        self,
        state: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        target: np.ndarray,
    ) -> None:
        """Update ``state`` in place from one example.

        Each feature's state holds its adjusted sum of gradients and its sum of squared gradients.
        """
        active_state = state.take(indices, axis=0)
        weights = self._weights(active_state)
        gradient = np.outer(values, logits_to_probabilities(values @ weights) - target)
        state[indices] = self._stepped(active_state, weights, gradient)

    def update_sparse(
        self,
        support: Support,
        state: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        target: np.ndarray,
    ) -> None:
        """Like ``update``, but for a state with one row per cell."""
        cells, values = support.spread(indices, values)
        active_state = state.take(cells, axis=0)
        weights = self._weights(active_state)
        errors = softmax(support.logits(cells, values * weights)).astype(np.float32)
        errors[int(target[0])] -= 1
        state[cells] = self._stepped(
            active_state, weights, values * errors.take(support.outputs.take(cells))
        )

    def _stepped(
        self, active_state: np.ndarray, weights: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        squared_grad_sum = active_state[:, 1] + gradient**2
        active_state[:, 0] += (
            gradient
            - weights
            * (np.sqrt(squared_grad_sum) - np.sqrt(active_state[:, 1]))
            / self.alpha
        )
        active_state[:, 1] = squared_grad_sum
        return active_state

    def _weights(self, state: np.ndarray) -> np.ndarray:
        adjusted_grad_sum = state[:, 0]
        squared_grad_sum = state[:, 1]
        return (adjusted_grad_sum.clip(-self.l1, self.l1) - adjusted_grad_sum) / (
            (self.beta + np.sqrt(squared_grad_sum)) / self.alpha + self.l2
        )
