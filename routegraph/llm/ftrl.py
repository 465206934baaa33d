"""Logistic regression over hashed binary features, trained with mini-batch FTRL-Proximal on a sharded model.

H. B. McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013. A single shuffle partitions the
data by feature into *shards*. Each shard stores its features' posting lists and accumulators. In each step,
every shard sums the mini-batch gradients, updates its weights and emits its contribution to each example's
margin; the shards are then checkpointed. Only one value per example passes through the driver, and all sums
are either exact or computed in a fixed order, so the model does not depend on the number of shards.

Each feature is scaled by its absolute log-count ratio (S. Wang and C. D. Manning, "Baselines and Bigrams",
2012). This stops the weights of thousands of uninformative words in a text from all shifting in one large step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routegraph.llm.ragged import bounds_of, concat_ranges, segment_sums
from routegraph.llm.tasks import release_memory, sum_vectors
from routegraph.plans.scratch import checkpoint, checkpoint_with_count, discard

# A posting packs a feature id into its high bits and the index of an example with that feature into its low bits.
FEATURE_BITS, EXAMPLE_BITS = 42, 21
BIAS_FEATURE = 0
POSTING_SCHEMA = "shard bigint, n_postings bigint, postings binary"

_EXAMPLE_MASK = (1 << EXAMPLE_BITS) - 1
_SHARD_DTYPES = {
    "features": "i8",
    "values": "f8",
    "bounds": "i8",
    "examples": "i4",
    "z": "f8",
    "n": "f8",
}
_SHARD_SCHEMA = ", ".join(f"{name} binary" for name in (*_SHARD_DTYPES, "sum"))
# Weights are quantized to multiples of this so that their sums are exact in any order.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL training hyperparameters.

    Attributes:
        alpha, beta: the per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1, l2: regularization strengths. ``fit`` scales ``l1`` by ``sqrt(n_examples)`` to match gradient noise.
        epochs, batches: the number of passes over the examples, and the number of mini-batches per pass.
        neutral_examples: pseudo-count at the base rate that smooths log-count ratios, downweighting rare features.
        min_gradient: a feature is kept only if its initial absolute gradient over all examples exceeds this.
        max_weights: a model with more weights raises an error instead of being collected and broadcast.
    """

    alpha: float = 1.0
    beta: float = 30.0
    l1: float = 0.2
    l2: float = 0.0
    epochs: int = 10
    batches: int = 2
    neutral_examples: float = 10.0
    min_gradient: float = 2.0
    max_weights: int = 500_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the accumulators. A weight is exactly 0 when ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self, z: np.ndarray, n: np.ndarray, gradients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the accumulators ``(z, n)`` after one gradient step."""
        new_n = n + gradients**2
        return (
            z
            + gradients
            - self.weights(z, n) * (np.sqrt(new_n) - np.sqrt(n)) / self.alpha,
            new_n,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def partition_postings(
    features: np.ndarray, examples: np.ndarray, n_shards: int
) -> list:
    """Range-partition distinct (feature, example) pairs by feature, returning the ``POSTING_SCHEMA`` columns.

    The sorted features are delta-encoded and byte-shuffled before compression, which halves their size.
    """
    postings = np.sort(features << EXAMPLE_BITS | examples)
    shard_ids = (postings >> EXAMPLE_BITS) // ((1 << FEATURE_BITS) // n_shards + 1)
    bounds = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
    packed = []
    for shard_postings in (postings[start:end] for start, end in pairwise(bounds)):
        deltas = (
            np.diff(shard_postings >> EXAMPLE_BITS, prepend=0) << EXAMPLE_BITS
            | shard_postings & _EXAMPLE_MASK
        )
        packed.append(
            pa.compress(
                deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
            )
        )
    return [shard_ids[bounds[:-1]], np.diff(bounds), packed]


def _unpack_postings(packed: pa.BinaryScalar, n_postings: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed.as_buffer(), 8 * n_postings, "zstd"), np.uint8
    )
    deltas = byte_planes.reshape(8, -1).T.flatten().view(np.int64)
    return np.cumsum(deltas >> EXAMPLE_BITS) << EXAMPLE_BITS | deltas & _EXAMPLE_MASK


@dataclass
class _FeatureShard:
    """Model shard: feature i has value ``values[i]`` and sorted posting list ``examples[bounds[i]:bounds[i + 1]]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    examples: np.ndarray
    z: np.ndarray
    n: np.ndarray

    @classmethod
    def of_postings(
        cls, table: pa.Table, labels: np.ndarray, base_rate: float, config: FtrlConfig
    ) -> _FeatureShard:
        """Build a shard, selecting features by their global counts. ``table`` holds all postings of its features."""
        postings = np.concatenate(
            list(
                map(
                    _unpack_postings, table["postings"], table["n_postings"].to_pylist()
                )
            )
        )
        postings.sort()
        # Drop features that occur in only one example, since they can only cause overfitting.
        is_boundary = np.diff(postings >> EXAMPLE_BITS, prepend=-1, append=-1) != 0
        postings = postings[~(is_boundary[:-1] & is_boundary[1:])]
        bounds = np.flatnonzero(
            np.diff(postings >> EXAMPLE_BITS, prepend=-1, append=-2)
        )
        features = postings[bounds[:-1]] >> EXAMPLE_BITS
        examples = (postings & _EXAMPLE_MASK).astype(np.int32)

        n_total = np.diff(bounds)
        n_positive = segment_sums(labels[examples], bounds)
        rate = (n_positive + config.neutral_examples * base_rate) / (
            n_total + config.neutral_examples
        )
        values = np.where(
            features == BIAS_FEATURE,
            1,
            np.abs(np.log(rate / (1 - rate) * (1 - base_rate) / base_rate)),
        )
        selected = (
            values * np.abs(n_positive - n_total * base_rate) > config.min_gradient
        ) | (features == BIAS_FEATURE)
        examples = examples[np.repeat(selected, n_total)]
        zeros = np.zeros(np.count_nonzero(selected))
        return cls(
            features[selected],
            values[selected],
            bounds_of(n_total[selected]),
            examples,
            zeros,
            zeros,
        )

    @classmethod
    def each_of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_FeatureShard]:
        for row in (
            row
            for batch in batches
            for row in zip(*batch.select(list(_SHARD_DTYPES)).columns)
        ):
            if row[0].is_valid:
                yield cls(
                    *(
                        np.frombuffer(value.as_py(), dtype)
                        for value, dtype in zip(row, _SHARD_DTYPES.values())
                    )
                )

    def weights(self, config: FtrlConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of features with nonzero weights, and each one's contribution to the margin."""
        weights = (
            np.rint(config.weights(self.z, self.n) * self.values / _WEIGHT_UNIT)
            * _WEIGHT_UNIT
        )
        return np.flatnonzero(weights), weights[weights != 0]

    def learn(self, residuals: np.ndarray, config: FtrlConfig) -> np.ndarray:
        """Apply one FTRL update and return this shard's contribution to each example's new margin."""
        self.z, self.n = config.update(
            self.z,
            self.n,
            self.values * segment_sums(residuals[self.examples], self.bounds),
        )
        active, weights = self.weights(config)
        sizes = np.diff(self.bounds)[active]
        return np.bincount(
            self.examples[concat_ranges(self.bounds[active], sizes)],
            weights.repeat(sizes),
            len(residuals),
        )


def _to_record_batch(**arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize arrays into one row, holding either a shard or the ``sum`` of a task's partial margins."""
    packed = dict.fromkeys([*_SHARD_DTYPES, "sum"]) | {
        name: array.tobytes() for name, array in arrays.items()
    }
    return pa.record_batch(
        {name: pa.array([value], pa.binary()) for name, value in packed.items()}
    )


def _initialize_shards(
    postings: DataFrame,
    n_shards: int,
    labels: np.ndarray,
    base_rate: float,
    config: FtrlConfig,
) -> DataFrame:
    def build_shard(table: pa.Table) -> pa.Table:
        shard = _FeatureShard.of_postings(table, labels, base_rate, config)
        release_memory()
        return pa.table(_to_record_batch(**vars(shard)))

    shards = postings.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
    n_partitions = min(n_shards, postings.sparkSession.sparkContext.defaultParallelism)
    return checkpoint(shards.repartition(n_partitions), free_shuffles=True)


def _run_training_step(
    shards: DataFrame, residuals: np.ndarray, config: FtrlConfig
) -> DataFrame:
    def update_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins = np.zeros(len(residuals))
        for shard in _FeatureShard.each_of(batches):
            margins += shard.learn(residuals, config)
            yield _to_record_batch(**vars(shard))
        yield _to_record_batch(sum=margins)

    updated_shards = checkpoint(shards.mapInArrow(update_shards, _SHARD_SCHEMA))
    discard(shards)
    return updated_shards


def _collect_weights(shards: DataFrame, config: FtrlConfig) -> dict[int, float]:
    def extract_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _FeatureShard.each_of(batches):
            active, weights = shard.weights(config)
            yield pa.record_batch(
                {"feature": shard.features[active], "weight": weights}
            )

    weights_df, n_weights = checkpoint_with_count(
        shards.mapInArrow(extract_weights, "feature bigint, weight double")
    )
    try:
        if n_weights > config.max_weights:
            raise ValueError(
                f"The model has {n_weights} weights, over {config.max_weights}; raise l1 or max_weights"
            )
        return dict(weights_df.collect())
    finally:
        discard(weights_df)
        discard(shards)


def fit(
    postings: DataFrame, n_shards: int, labels: np.ndarray, config: FtrlConfig
) -> pa.Table:
    """Train the model and return ``(feature, weight)`` rows sorted by feature.

    ``postings`` is the output of ``partition_postings``, and ``labels`` holds a value from 0 to 1 per example.
    Every example must include ``BIAS_FEATURE``. Its weight starts at the smoothed log-odds of the positive
    class. This prior is not regularized, and is negative when there are no examples.
    """
    config = replace(config, l1=config.l1 * sqrt(len(labels)))
    base_rate = (labels.sum() + 1) / (len(labels) + 3)
    shards = _initialize_shards(postings, n_shards, labels, base_rate, config)
    prior = log(base_rate / (1 - base_rate))
    for step in range(config.epochs * config.batches if len(labels) else 0):
        margins = prior + (sum_vectors(shards.select("sum").dropna()) if step else 0)
        batch_mask = np.arange(len(labels)) % config.batches == step % config.batches
        shards = _run_training_step(
            shards, (sigmoid(margins) - labels) * batch_mask, config
        )
    weights = _collect_weights(shards, config)
    weights[BIAS_FEATURE] = weights.get(BIAS_FEATURE, 0.0) + prior
    return pa.table(
        {"feature": list(weights), "weight": list(weights.values())}
    ).sort_by("feature")
