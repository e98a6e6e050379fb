"""A small masked language model with a hierarchical softmax: it predicts a word's class, then its leaf in that class."""

from typing import NamedTuple

import numpy as np

from hazecast.llm.optimizer import Adam
from hazecast.llm.word_tree import Paths, WordTree
from hazecast.llm.words import lengths_to_offsets, lengths_to_segment_ids, concat_ranges

CONTEXT_RADIUS = 2
EMBEDDING_DIM = 12
HIDDEN_DIM = 32
# The input id for positions before the start and after the end of a text.
PADDING_ID = 0

_BATCH_SIZE = 4096
# A batch is processed in slices of this many examples, so that their activations stay in the CPU cache.
_SLICE_SIZE = 1024
# The slice size for tree paths, which have many steps per example.
_PATH_SLICE_SIZE = 512
_TREE_NODE_RATE = 0.2


class Network(NamedTuple):
    """Concatenated embeddings of the `CONTEXT_RADIUS` words on each side, then a ReLU hidden layer and a softmax.

    The softmax predicts the class. `cue_weights` projects the hidden layer to a query vector. At each internal tree
    node on the path to the word, the dot product of the query and the node's row of `fork_vectors` is added to the
    count-based prior log-odds.
    """

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray
    cue_weights: np.ndarray
    fork_vectors: np.ndarray

    @classmethod
    def untrained(
        cls, n_embeddings: int, class_priors: np.ndarray, n_nodes: int = 0
    ) -> "Network":
        """Initialize a network that predicts the class and word priors regardless of context."""
        rng = np.random.default_rng(0)
        input_dim = 2 * CONTEXT_RADIUS * EMBEDDING_DIM
        parameters = (
            rng.normal(0, 0.1, (n_embeddings, EMBEDDING_DIM)),
            rng.normal(0, input_dim**-0.5, (input_dim, HIDDEN_DIM)),
            np.zeros(HIDDEN_DIM),
            np.zeros((HIDDEN_DIM, len(class_priors))),
            np.log(class_priors),
            rng.normal(0, HIDDEN_DIM**-0.5, (HIDDEN_DIM, EMBEDDING_DIM)),
            np.zeros((n_nodes, EMBEDDING_DIM)),
        )
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    def flat(self) -> np.ndarray:
        return np.concatenate([parameter.ravel() for parameter in self])

    def with_flat(self, vector: np.ndarray) -> "Network":
        chunks = np.split(
            vector.astype(np.float32),
            np.cumsum([parameter.size for parameter in self])[:-1],
        )
        return Network(
            *(chunk.reshape(parameter.shape) for chunk, parameter in zip(chunks, self))
        )

    def word_log_probabilities(
        self, contexts: np.ndarray, words: np.ndarray, tree: WordTree
    ) -> np.ndarray:
        """Return the log-probability of each word given its context."""
        log_probs = np.empty(len(words))
        queries = np.empty((len(words), EMBEDDING_DIM), self.cue_weights.dtype)
        for chunk in _slices(len(words)):
            _, hidden, exp_logits = self._forward(contexts[chunk])
            log_probs[chunk], queries[chunk] = (
                _class_log_probs(exp_logits, tree.classes.take(words[chunk])),
                hidden.T @ self.cue_weights,
            )
        order = tree.by_leaf(words)
        for chunk in _slices(len(words), _BATCH_SIZE):
            batch = order[chunk]
            batch_queries = queries.take(batch, axis=0)
            path_nll = np.zeros(len(batch))
            for active, steps in tree.levels(words.take(batch)):
                path_nll[active] += np.log1p(
                    _odds_against(
                        batch_queries[active],
                        self.fork_vectors.take(steps.forks, axis=0),
                        steps,
                    )
                )
            log_probs[batch] -= path_nll
        return log_probs

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray, paths: Paths | None = None
    ) -> np.ndarray:
        """Return the joint log-probability of each example's class and its path within that class, given its context."""
        paths = paths or Paths.empty(len(classes))
        _, hidden, exp_logits = self._forward(contexts)
        *_, odds_against = self._descend(hidden.T @ self.cue_weights, paths)
        path_nll = np.bincount(
            lengths_to_segment_ids(paths.depths), np.log1p(odds_against), len(classes)
        )
        return _class_log_probs(exp_logits, classes) - path_nll

    def trained(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        tree: WordTree,
        learning_rate: float = 0.01,
    ) -> "Network":
        """Return a copy trained for one shuffled epoch. Small datasets use smaller batches.

        A batch visits only a few tree nodes, so node vectors use AdaGrad, which unlike Adam leaves the rest unchanged.
        """
        network = self.with_flat(self.flat())
        *dense_params, node_vectors = network
        optimizer = Adam(dense_params, learning_rate)
        sum_squares = np.ones(len(node_vectors), np.float32)
        local_ids = np.zeros(len(node_vectors), np.int32)
        order = np.random.default_rng(0).permutation(len(words))
        batch_size = int(np.clip(len(words) // 200, 16, _BATCH_SIZE))
        contexts = contexts.take(order, axis=0)
        words = words.take(order)
        classes = tree.classes.take(words)
        for chunk in _slices(len(order), batch_size):
            class_order = classes[chunk].astype(np.uint8).argsort(kind="stable")
            batch = words[chunk].take(class_order)
            paths = tree.paths(batch)
            is_visited = np.zeros(len(node_vectors), bool)
            is_visited[paths.forks] = True
            visited = np.flatnonzero(is_visited)
            local_ids[visited] = np.arange(len(visited), dtype=local_ids.dtype)
            subnetwork = network._replace(
                fork_vectors=node_vectors.take(visited, axis=0)
            )
            paths = paths._replace(forks=local_ids.take(paths.forks).astype(np.intp))
            *dense_grads, node_grads = subnetwork.gradients(
                contexts[chunk], classes[chunk], paths, class_order
            )
            optimizer.rate = learning_rate * (1 - chunk.start / len(order))
            optimizer.step(dense_grads)
            new_sum_squares = sum_squares.take(visited) + len(
                batch
            ) ** 2 / EMBEDDING_DIM * np.einsum("ij,ij->i", node_grads, node_grads)
            sum_squares[visited] = new_sum_squares
            node_grads *= _expand_row_factors(
                _TREE_NODE_RATE * len(batch) / np.sqrt(new_sum_squares)
            )
            _as_row_view(node_vectors).put(
                visited,
                _as_row_view(
                    np.subtract(subnetwork.fork_vectors, node_grads, out=node_grads)
                ),
            )
        return network

    def gradients(
        self,
        contexts: np.ndarray,
        classes: np.ndarray,
        paths: Paths | None = None,
        order: np.ndarray | None = None,
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in parameter order.

        `paths` may list the examples in a different `order`. Sorting by class keeps their tree nodes in the CPU cache.
        """
        paths = paths or Paths.empty(len(classes))
        order = np.arange(len(classes)) if order is None else order
        forward_passes = [
            (chunk, *self._forward(contexts[chunk])) for chunk in _slices(len(classes))
        ]
        queries = np.vstack(
            [hidden.T @ self.cue_weights for _, _, hidden, _ in forward_passes]
        )
        query_grads, node_grads = np.empty_like(queries), np.zeros_like(
            _as_complex_view(self.fork_vectors).T, order="C"
        )
        for chunk in _slices(len(classes), _PATH_SLICE_SIZE):
            chunk_grads = self._cue_errors(
                queries.take(order[chunk], axis=0), paths.of(chunk), node_grads
            )
            _as_row_view(query_grads).put(order[chunk], _as_row_view(chunk_grads))
        node_grads = node_grads.T.copy().view(queries.dtype)

        embedding_grads, dense_grads = np.zeros(
            self.embeddings.shape[::-1], np.float32
        ), [0, 0, 0, 0, 0]
        for chunk, inputs, hidden, errors in forward_passes:
            errors *= 1 / errors.sum(axis=0)
            errors.ravel()[_flat_indices(classes[chunk])] -= 1
            query_errors = query_grads[chunk]
            hidden_errors = self.class_weights @ errors
            hidden_errors += self.cue_weights @ query_errors.T
            hidden_errors *= hidden > 0
            chunk_grads = [
                (hidden_errors @ inputs).T,
                hidden_errors.sum(axis=1),
                hidden @ errors.T,
                errors.sum(axis=1),
            ]
            dense_grads = [
                total + gradient
                for total, gradient in zip(
                    dense_grads, [*chunk_grads, hidden @ query_errors]
                )
            ]

            input_errors = (
                (self.hidden_weights @ hidden_errors)
                .reshape(2 * CONTEXT_RADIUS, EMBEDDING_DIM, -1)
                .swapaxes(0, 1)
            )
            input_ids = contexts[chunk].T.ravel().astype(np.intp)
            for total, column in zip(embedding_grads, input_errors):
                np.add.at(total, input_ids, column.ravel())
        return [
            np.divide(total, len(classes), order="C")
            for total in (embedding_grads.T, *dense_grads, node_grads)
        ]

    def _cue_errors(
        self, queries: np.ndarray, paths: Paths, node_grads: np.ndarray
    ) -> np.ndarray:
        """Return each query's gradient, and accumulate node gradients as complex pairs into `node_grads`'s columns."""
        queries, node_vectors, odds_against = self._descend(queries, paths)
        errors = _expand_row_factors(-paths.sides * odds_against / (1 + odds_against))
        queries *= errors
        node_vectors *= errors
        for total, column in zip(node_grads, _as_complex_view(queries).T):
            np.add.at(total, paths.forks, column)
        query_grads = np.zeros((len(paths.depths), EMBEDDING_DIM), queries.dtype)
        has_path = paths.depths > 0
        query_grads[has_path] = np.add.reduceat(
            node_vectors, lengths_to_offsets(paths.depths)[:-1][has_path]
        )
        return query_grads

    def _descend(
        self, queries: np.ndarray, paths: Paths
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, the node vector and the odds against the branch taken for each path step."""
        queries = queries.repeat(paths.depths, axis=0)
        node_vectors = self.fork_vectors.take(paths.forks, axis=0)
        return queries, node_vectors, _odds_against(queries, node_vectors, paths)

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs (a row per example), activations and unnormalised probabilities (a column per example)."""
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = self.hidden_weights.T @ inputs.T
        hidden += self.hidden_biases[:, None]
        logits = self.class_weights.T @ _clamp_min_inplace(hidden, 0)
        logits += self.class_biases[:, None]
        logits -= logits.max(axis=0)
        return inputs, hidden, np.exp(_clamp_min_inplace(logits, -80), out=logits)


def _odds_against(
    queries: np.ndarray, node_vectors: np.ndarray, steps: Paths
) -> np.ndarray:
    log_odds = np.einsum("ij,ij->i", queries, node_vectors) + steps.log_odds
    return np.exp((-steps.sides * log_odds).clip(-80, 80))


def _class_log_probs(exp_logits: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return np.log(exp_logits.take(_flat_indices(classes)) / exp_logits.sum(axis=0))


def _flat_indices(classes: np.ndarray) -> np.ndarray:
    """Return the flat index of each example's class in a matrix of shape (n_classes, n_examples)."""
    return classes * len(classes) + np.arange(len(classes))


def _clamp_min_inplace(values: np.ndarray, min_value: float) -> np.ndarray:
    """Clamp `values` to at least `min_value` in place. NumPy's maximum uses SIMD against a row, but not a scalar."""
    return np.maximum(
        values, np.full(values.shape[1], min_value, values.dtype), out=values
    )


def _expand_row_factors(factors: np.ndarray) -> np.ndarray:
    """Repeat each factor across a row, which is faster than broadcasting for such short rows."""
    return factors.repeat(EMBEDDING_DIM).reshape(-1, EMBEDDING_DIM)


def _as_complex_view(matrix: np.ndarray) -> np.ndarray:
    """View each pair of floats as a complex number, so that one addition updates both."""
    return matrix.view(np.result_type(matrix, np.complex64))


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """View each row as a single element, so that it is copied in one operation."""
    return matrix.view(f"V{matrix.itemsize * matrix.shape[1]}")


def _slices(length: int, size: int = _SLICE_SIZE) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]


def build_contexts(input_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the padded context window for each word of the concatenated texts, excluding the word itself."""
    starts = lengths_to_offsets(lengths + CONTEXT_RADIUS) + CONTEXT_RADIUS
    positions = concat_ranges(starts[:-1], lengths)
    padded = np.full(starts[-1], PADDING_ID, np.int32)
    padded[positions] = input_ids
    return np.stack(
        [
            padded[positions + offset]
            for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
            if offset
        ],
        axis=1,
    )
