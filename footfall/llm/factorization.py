"""A second-order factorization machine for binary classification (Rendle, 2010), trained on Spark."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod

from footfall.llm.arrays import flatten_list_array, concat_ranges, counts_to_row_indices
from footfall.runtime import materialize

NUM_FACTORS = 8
NUM_ROUNDS = 3
STEPS_PER_ROUND = 400
BATCH_SIZE = 64
EXAMPLES_PER_SHARD = 8192
LEARNING_RATE = 0.05
WEIGHT_PENALTY = 0.03
FACTOR_PENALTY = 0.3
MAX_DROPOUT = 0.5
# Number of adjacent features that encode the same input and are dropped out together.
TIED_FEATURES = 2


class SparseRows(NamedTuple):
    """Examples in CSR format: non-zero feature indices, their values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dense(self, rows: np.ndarray, num_features: int) -> np.ndarray:
        """Return the selected rows as a dense matrix."""
        counts = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], counts)
        matrix = np.zeros((len(rows), num_features), np.float32)
        matrix[counts_to_row_indices(counts), self.features[indices]] = self.values[
            indices
        ]
        return matrix


class FactorizationMachine(NamedTuple):
    """A bias, linear weights, and latent factors whose dot products weight pairwise interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, examples: SparseRows) -> np.ndarray:
        """Predict each example's positive-class probability in time linear in its feature count."""
        rows = counts_to_row_indices(np.diff(examples.bounds))
        num_examples = len(examples.bounds) - 1
        values = examples.values.astype(np.float64)
        self_interactions = (self.factors**2).sum(axis=1)[examples.features] * values**2
        linear = self.weights[examples.features] * values
        logits = self.bias + np.bincount(
            rows, linear - self_interactions / 2, num_examples
        )
        for factor in self.factors.T:
            logits += (
                np.bincount(rows, factor[examples.features] * values, num_examples) ** 2
                / 2
            )
        return _sigmoid(logits)

    def gradients(self, matrix: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the gradients of the mean logistic loss with respect to bias, weights and factors."""
        sums = matrix @ self.factors
        squares = matrix * matrix
        interactions = (sums * sums).sum(axis=1) - squares @ (self.factors**2).sum(
            axis=1
        )
        errors = (
            _sigmoid(self.bias + matrix @ self.weights + interactions / 2) - labels
        ) / len(labels)
        yield errors.sum(keepdims=True)
        yield errors @ matrix
        yield matrix.T @ (errors[:, None] * sums) - (errors @ squares)[
            :, None
        ] * self.factors


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _unpack_parameters(
    parameters: np.ndarray, num_features: int
) -> FactorizationMachine:
    """Build a model whose bias, weights and factors are views of the flat parameter array."""
    factors = parameters[1 + num_features :].reshape(num_features, NUM_FACTORS)
    return FactorizationMachine(
        parameters[:1], parameters[1 : 1 + num_features], factors
    )


def initialize_parameters(num_features: int, seed: int) -> np.ndarray:
    """Return a flat parameter array with zero bias and weights, and small random factors."""
    factors = np.random.default_rng(seed).normal(0, 0.01, num_features * NUM_FACTORS)
    return np.append(np.zeros(1 + num_features), factors).astype(np.float32)


def _apply_feature_dropout(matrix: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply dropout to about two thirds of the examples for robustness to missing features."""
    dropout_rates = rng.uniform(-MAX_DROPOUT / 2, MAX_DROPOUT, (len(matrix), 1))
    keep_mask = (
        rng.random((len(matrix), matrix.shape[1] // TIED_FEATURES), np.float32)
        >= dropout_rates
    )
    return matrix * np.repeat(keep_mask, TIED_FEATURES, axis=1)


def train_shard(
    parameters: np.ndarray,
    examples: SparseRows,
    labels: np.ndarray,
    total_examples: int,
    round_index: int,
) -> np.ndarray:
    """Run one round of Adam on a single shard with a linearly decaying learning rate.

    `total_examples` is the count across all shards. Sampling is class-balanced, so both labels are
    equally likely regardless of their frequency.
    """
    parameters, num_features = parameters.copy(), (len(parameters) - 1) // (
        1 + NUM_FACTORS
    )
    model = _unpack_parameters(parameters, num_features)
    rng = np.random.default_rng(round_index)
    penalties = (
        np.repeat(
            [0, WEIGHT_PENALTY, FACTOR_PENALTY],
            [1, num_features, num_features * NUM_FACTORS],
        )
        / total_examples
    )
    penalties = penalties.astype(np.float32)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels),
        (STEPS_PER_ROUND, BATCH_SIZE),
        p=sample_weights / sample_weights.sum(),
    )
    for step, rows in enumerate(batches, 1):
        param_grads = model.gradients(
            _apply_feature_dropout(examples.dense(rows, num_features), rng),
            labels[rows],
        )
        gradient = (
            np.concatenate([grad.ravel() for grad in param_grads])
            + penalties * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        learning_rate = LEARNING_RATE * (
            1 - (round_index + step / STEPS_PER_ROUND) / (NUM_ROUNDS + 0.1)
        )
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3
        parameters -= learning_rate / (1 - 0.9**step) * first_moment / scale
    return parameters


def fit_factorization_machine(
    examples: DataFrame, total_examples: int, num_features: int, seed: int = 0
) -> FactorizationMachine:
    """Fit a model on rows of `key`, `label`, `features` (indices below `num_features`) and `values`.

    Examples are partitioned by key into shards of bounded size. Each round trains one model replica
    per shard and averages their parameters. The result does not depend on the input partitioning.
    """
    num_shards = math.ceil(total_examples / EXAMPLES_PER_SHARD)
    examples = materialize(examples.withColumn("shard", pmod("key", lit(num_shards))))
    parameters = initialize_parameters(num_features, seed)
    for round_index in range(NUM_ROUNDS):
        parameters = _train_and_average_shards(
            examples, parameters, total_examples, round_index
        )
    return _unpack_parameters(parameters, num_features)


def _train_and_average_shards(
    examples: DataFrame,
    initial_parameters: np.ndarray,
    total_examples: int,
    round_index: int,
) -> np.ndarray:
    def train_replica(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("key", "ascending"), ("label", "ascending")])
        rows = SparseRows(
            flatten_list_array(shard["features"])[0],
            *flatten_list_array(shard["values"])
        )
        labels = shard["label"].to_numpy().astype(np.int8)
        parameters = train_shard(
            initial_parameters, rows, labels, total_examples, round_index
        )
        return pa.table({"place": np.arange(len(parameters)), "value": parameters})

    replicas = examples.groupBy("shard").applyInArrow(
        train_replica, "place bigint, value float"
    )
    exact_mean = avg(col("value").cast("decimal(18, 9)")).cast("float").alias("value")
    return (
        replicas.groupBy("place")
        .agg(exact_mean)
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
