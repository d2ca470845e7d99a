"""Learn a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions that cut few edges. A small classifier is then trained to
predict the partitions of a vector's neighbours, which extends the partitioning to the whole space.
"""

import math
from dataclasses import dataclass

import numpy as np

from starhouse.llm.fitting import run_gradient_descent

GRAPH_DEGREE = 10
# Maximum ratio of a partition's size to the mean partition size in the sample.
MAX_IMBALANCE = 1.05
SMOOTHING_STEPS = 60
TRAINING_STEPS = 120
DISTANCE_BATCH_ROWS = 256


@dataclass(frozen=True)
class Router:
    """A softmax classifier over the partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.weights.shape[0]

    @property
    def partitions(self) -> int:
        return self.weights.shape[1]

    def likeliest(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return the ``top_k`` partitions for each vector, in descending order of probability."""
        neg_logits = -(vectors @ self.weights + self.bias)
        return (
            neg_logits.argmin(1)[:, None]
            if top_k == 1
            else np.argsort(neg_logits, axis=1, kind="stable")[:, :top_k]
        )


def fit_router(sample: np.ndarray, num_partitions: int) -> Router:
    """Partition the sample's k-NN graph and train the classifier on the partitions of each vector's neighbours."""
    num_partitions = max(1, min(num_partitions, len(sample)))
    if num_partitions == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    mean = sample.mean(0)
    # The scaled inputs have variance at most 1 in every direction, which bounds the curvature of the loss.
    scale = np.linalg.norm(sample - mean, 2) / math.sqrt(len(sample)) or 1.0
    inputs = np.column_stack([(sample - mean) / scale, np.ones(len(sample))]).astype(
        np.float32
    )
    neighbours = build_knn_graph(inputs, min(GRAPH_DEGREE, len(sample) - 1))
    partition_ids = partition_graph(neighbours, num_partitions)
    neighbourhood_partitions = np.column_stack(
        [partition_ids, partition_ids[neighbours]]
    )
    targets = np.zeros((len(sample), num_partitions), np.float32)
    np.add.at(
        targets,
        (np.arange(len(sample))[:, None], neighbourhood_partitions),
        1 / neighbourhood_partitions.shape[1],
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return (
            inputs.T
            @ (exp_logits / exp_logits.sum(1, keepdims=True) - targets)
            / len(inputs)
        )

    initial_weights = np.zeros((inputs.shape[1], num_partitions), np.float32)
    fitted_weights = run_gradient_descent(
        compute_gradient, initial_weights, 2.0, TRAINING_STEPS
    ).astype(np.float64)
    return Router(
        fitted_weights[:-1] / scale,
        fitted_weights[-1] - mean @ fitted_weights[:-1] / scale,
    )


def build_knn_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each vector's ``degree`` nearest neighbours, excluding itself."""
    squared_norms = (vectors**2).sum(1)
    neighbour_batches = []
    for start in range(0, len(vectors), DISTANCE_BATCH_ROWS):
        distances = (
            squared_norms - 2 * vectors[start : start + DISTANCE_BATCH_ROWS] @ vectors.T
        )
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbour_batches.append(
            np.argpartition(distances, degree - 1)[:, :degree].copy()
        )
    return np.concatenate(neighbour_batches)


def partition_graph(neighbours: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign nodes to partitions by recursive spectral bisection, then greedily move nodes to reduce the edge cut."""
    nodes = np.arange(len(neighbours))
    edges = np.stack([np.repeat(nodes, neighbours.shape[1]), neighbours.ravel()])
    src, dst = np.concatenate([edges, edges[::-1]], axis=1)
    partition_ids = _bisect_graph(
        len(nodes), src, dst, num_partitions, np.random.default_rng(0)
    )

    adjacency_list = np.split(
        dst[np.argsort(src, kind="stable")], np.cumsum(np.bincount(src))[:-1]
    )
    sizes = np.bincount(partition_ids, minlength=num_partitions)
    min_size = math.ceil(len(nodes) / num_partitions / MAX_IMBALANCE)
    max_size = math.floor(len(nodes) / num_partitions * MAX_IMBALANCE)
    moved = True
    while moved:
        moved = False
        for node, adjacent_nodes in enumerate(adjacency_list):
            current = partition_ids[node]
            edge_counts = np.bincount(
                partition_ids[adjacent_nodes], minlength=num_partitions
            )
            best = (edge_counts * (sizes < max_size)).argmax()
            if (
                edge_counts[best] > edge_counts[current]
                and sizes[best] < max_size
                and sizes[current] > min_size
            ):
                partition_ids[node], sizes[current], sizes[best], moved = (
                    best,
                    sizes[current] - 1,
                    sizes[best] + 1,
                    True,
                )
    return partition_ids


def _bisect_graph(
    size: int,
    src: np.ndarray,
    dst: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Recursively bisect a graph along its Fiedler vector, approximated by power iteration from a random vector."""
    partition_ids = np.zeros(size, np.int64)
    if num_partitions == 1:
        return partition_ids
    fiedler = rng.normal(size=size)
    degrees = np.bincount(src, minlength=size) + 1
    for _ in range(SMOOTHING_STEPS):
        fiedler = (fiedler + np.bincount(src, fiedler[dst], minlength=size)) / degrees
        fiedler -= np.average(fiedler, weights=degrees)
        fiedler /= np.abs(fiedler).max() or 1.0
    num_lower = num_partitions // 2
    is_upper = np.argsort(np.argsort(fiedler)) >= size * num_lower // num_partitions
    for node_mask, partition_offset, num_subpartitions in (
        (~is_upper, 0, num_lower),
        (is_upper, num_lower, num_partitions - num_lower),
    ):
        edge_mask = node_mask[src] & node_mask[dst]
        local_ids = np.cumsum(node_mask) - 1
        edges = local_ids[src[edge_mask]], local_ids[dst[edge_mask]]
        partition_ids[node_mask] = partition_offset + _bisect_graph(
            node_mask.sum(), *edges, num_subpartitions, rng
        )
    return partition_ids
