"""Learn a partitioning of a vector space from a bounded sample.

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut.
A small neural network is then trained to predict which partitions contain a vector's neighbours.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np

_GRAPH_NEIGHBOURS = 10
_MAX_IMBALANCE = 1.05
_POWER_ITERATIONS = 12
_REFINEMENT_ITERATIONS = 12
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 500
_TRAINING_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that maps unit vectors to partitions."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> Router:
        """Deserialize a router from the output of `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize all weights for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def hidden(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the hidden layer's ReLU activations."""
        return np.maximum(vectors @ self.hidden_weights + self.hidden_bias, 0)

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of each partition for each vector."""
        logits = self.hidden(vectors) @ self.output_weights + self.output_bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def fit_router(vectors: np.ndarray, n_partitions: int, seed: int = 0) -> Router:
    """Fit a router with `n_partitions` to a sample of unit vectors. Deterministic for a given sample and seed.

    Vectors deep in a tree are tightly clustered, so they are centred and scaled for training. That
    normalisation is then folded into the first layer.
    """
    if n_partitions == 1:
        return Router(
            np.zeros((vectors.shape[1], 0)), np.zeros(0), np.zeros((0, 1)), np.zeros(1)
        )
    rng = np.random.default_rng(seed)
    mean = vectors.mean(axis=0)
    scale = math.sqrt(vectors.var(axis=0).sum()) or 1
    scaled = ((vectors - mean) / scale).astype(np.float32)
    graph = build_knn_graph(scaled)
    trained = _train(
        scaled,
        partition_graph(scaled, graph, n_partitions, rng)[graph],
        n_partitions,
        rng,
    )
    weights = trained.hidden_weights.astype(float) / scale
    return Router(
        weights,
        trained.hidden_bias - mean @ weights,
        trained.output_weights,
        trained.output_bias,
    )


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return one row per vector: its own index, followed by the indices of its nearest neighbours."""
    k = min(_GRAPH_NEIGHBOURS, len(vectors) - 1)
    graph = np.empty((len(vectors), k + 1), np.int64)
    graph[:, 0] = np.arange(len(vectors))
    half_squared_norms = (vectors * vectors).sum(axis=1) / 2
    for rows in np.array_split(graph[:, 0], math.ceil(len(vectors) / 128)):
        distance = half_squared_norms - vectors[rows] @ vectors.T
        distance[np.arange(len(rows)), rows] = np.inf
        graph[rows, 1:] = np.argpartition(distance, k, axis=1)[:, :k]
    return graph


def partition_graph(
    vectors: np.ndarray, graph: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions by recursive bisection, followed by greedy refinement under a capacity limit.

    Vectors are first averaged with their neighbours, bringing adjacent nodes closer to reduce the edge cut.
    """
    smoothed = vectors
    for _ in range(2):
        smoothed = sum(smoothed[column] for column in graph.T) / graph.shape[1]
    assignments = np.zeros(len(vectors), np.int64)
    _bisect(smoothed, np.arange(len(vectors)), range(n_partitions), assignments, rng)
    src = np.repeat(graph[:, 0], graph.shape[1] - 1)
    dst = graph[:, 1:].ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    capacity = math.ceil(_MAX_IMBALANCE * len(vectors) / n_partitions)
    for _ in range(_REFINEMENT_ITERATIONS):
        candidates, edge_counts = np.unique(
            src * n_partitions + assignments[dst], return_counts=True
        )
        node, partition = np.divmod(candidates, n_partitions)
        gain = (
            edge_counts
            - np.bincount(node, edge_counts * (partition == assignments[node]))[node]
        )
        # Move only a random subset per iteration, or adjacent nodes would keep swapping partitions.
        moves = np.flatnonzero((gain > 0) & (rng.random(len(vectors)) < 0.5)[node])
        sizes = np.bincount(assignments, minlength=n_partitions)
        moved = set()
        for move in moves[np.argsort(-gain[moves], kind="stable")]:
            if sizes[partition[move]] < capacity and node[move] not in moved:
                sizes[assignments[node[move]]] -= 1
                sizes[partition[move]] += 1
                assignments[node[move]] = partition[move]
                moved.add(node[move])
    return assignments


def _bisect(
    vectors: np.ndarray,
    nodes: np.ndarray,
    partition_ids: range,
    assignments: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Assign `nodes` evenly to `partition_ids` by recursively splitting along their first principal component."""
    if len(partition_ids) == 1 or len(nodes) < 2:
        assignments[nodes] = partition_ids[0]
        return
    centred = vectors[nodes] - vectors[nodes].mean(axis=0)
    direction = rng.standard_normal(vectors.shape[1], np.float32)
    for _ in range(_POWER_ITERATIONS):
        direction = centred.T @ (centred @ direction)
        direction /= np.linalg.norm(direction) or 1
    sorted_nodes = nodes[np.argsort(centred @ direction, kind="stable")]
    mid = len(partition_ids) // 2
    split_index = len(nodes) * mid // len(partition_ids)
    _bisect(vectors, sorted_nodes[:split_index], partition_ids[:mid], assignments, rng)
    _bisect(vectors, sorted_nodes[split_index:], partition_ids[mid:], assignments, rng)


def _train(
    vectors: np.ndarray, labels: np.ndarray, n_classes: int, rng: np.random.Generator
) -> Router:
    """Minimise cross-entropy against multiple `labels` per vector, using Adam with weight decay."""
    router = Router(
        rng.standard_normal((vectors.shape[1], _HIDDEN_UNITS), np.float32),
        np.zeros(_HIDDEN_UNITS, np.float32),
        np.zeros((_HIDDEN_UNITS, n_classes), np.float32),
        np.zeros(n_classes, np.float32),
    )
    parameters = list(vars(router).values())
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(vectors), size=_TRAINING_BATCH_SIZE)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / _TRAINING_STEPS))
        grads = _compute_gradients(
            router, vectors[batch_indices], labels[batch_indices]
        )
        for parameter, first_moment, second_moment, grad in zip(
            parameters, first_moments, second_moments, grads
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            parameter -= learning_rate * (update + _WEIGHT_DECAY * parameter)
    return router


def _compute_gradients(
    router: Router, vectors: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the loss gradient with respect to each of the router's parameter arrays."""
    hidden = router.hidden(vectors)
    logits = hidden @ router.output_weights + router.output_bias
    grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    grad_logits /= grad_logits.sum(axis=1, keepdims=True)
    np.subtract.at(
        grad_logits,
        (np.arange(len(vectors))[:, None], labels),
        np.float32(1 / labels.shape[1]),
    )
    grad_hidden = (grad_logits @ router.output_weights.T) * (hidden > 0)
    return [
        vectors.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
