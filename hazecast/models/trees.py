"""An ensemble of regression trees as flat arrays, for scoring a batch of rows inside a task."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1

# Rows are scored in chunks of this many row-tree pairs, which stay in the processor's cache.
CHUNK_CELLS = 1 << 16
MAX_MASK_BYTES = 1 << 26


@dataclass(frozen=True)
class Trees:
    """One entry per node. A tree's nodes are adjacent, root first; `left` and `right` index these arrays."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.roots)

    @classmethod
    def from_arrow(cls, trees: pa.ListArray, inputs: tuple[str, ...]) -> "Trees":
        """From the registry's layout: one list of nodes per tree, numbered within the tree."""
        sizes = trees.value_lengths().to_numpy().astype(np.intp)
        roots = np.cumsum(sizes) - sizes
        nodes = trees.flatten()
        feature = (
            pc.index_in(nodes.field("feature"), pa.array(inputs, pa.string()))
            .fill_null(LEAF)
            .to_numpy()
        )

        def numbers(name: str) -> np.ndarray:
            return nodes.field(name).fill_null(0).to_numpy()

        def children(name: str) -> np.ndarray:
            return np.where(
                feature == LEAF,
                np.arange(len(nodes)),
                numbers(name) + np.repeat(roots, sizes),
            )

        left = children("left_node")
        right = children("right_node")
        return cls(
            roots, feature, numbers("threshold"), left, right, numbers("leaf_value")
        )

    def to_arrow(self, inputs: tuple[str, ...]) -> pa.ListArray:
        is_leaf = self.feature == LEAF
        root = self.roots[self._tree]
        fields = {
            "feature": pa.array(inputs, pa.string()).take(
                pa.array(self.feature, mask=is_leaf)
            ),
            "threshold": pa.array(self.threshold, mask=is_leaf),
            "left_node": pa.array(self.left - root, pa.int32(), mask=is_leaf),
            "right_node": pa.array(self.right - root, pa.int32(), mask=is_leaf),
            "leaf_value": pa.array(self.value, mask=~is_leaf),
        }
        nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            pa.array([*self.roots, len(nodes)], pa.int32()), nodes
        )

    def leaf_sums(self, x: np.ndarray) -> np.ndarray:
        """For each row of `x`, the sum of the leaves that it reaches."""
        leaves = self._leaves_by_mask if self._masks else self._leaves_by_descent
        chunks = np.array_split(x, 1 + len(x) * len(self) // CHUNK_CELLS)
        return np.concatenate([leaves(chunk).sum(axis=1) for chunk in chunks])

    def shifts(self, x: np.ndarray, changes: dict[int, float]) -> np.ndarray:
        """Per feature of `changes`, how each row's sum moves when that feature alone takes the value given.

        The outcomes of a small tree's splits fit into a byte, from which only the features that it uses are looked up.
        """
        shifts = np.zeros((len(changes), len(x)))
        by_feature = dict(zip(changes, shifts, strict=True))
        if self._by_outcomes is None:
            ordinary = self.leaf_sums(x)
            for feature in changes.keys() & set(self.feature.tolist()):
                changed = np.where(
                    np.arange(x.shape[1]) == feature, changes[feature], x
                )
                by_feature[feature] += self.leaf_sums(changed) - ordinary
            return shifts

        columns = np.ascontiguousarray(x.T)
        for splits, values in self._by_outcomes:
            outcomes, altered = np.zeros(len(x), np.uint8), {}
            for bit, (feature, threshold) in enumerate(splits):
                outcomes += (columns[feature] > threshold).view(np.uint8) * (1 << bit)
                if feature in changes:
                    others = altered.get(feature, np.arange(len(values))) & ~(1 << bit)
                    altered[feature] = others | (changes[feature] > threshold) << bit
            outcomes = outcomes.astype(np.intp)
            for feature, new in altered.items():
                by_feature[feature] += (values[new] - values).take(
                    outcomes, mode="wrap"
                )
        return shifts

    def own_leaves(
        self, trees: np.ndarray, x: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """The leaf that each of these `trees` gives for its own one of the `rows` of `x`."""
        node = self.roots[trees]
        while ((feature := self.feature[node]) != LEAF).any():
            node = self._children[2 * node + (x[rows, feature] > self.threshold[node])]
        return self.value[node]

    def _leaves_by_descent(self, x: np.ndarray) -> np.ndarray:
        """Move all rows down all trees one level at a time. A leaf is its own child.

        The rows of one tree are adjacent, since its nodes fit into the processor's cache and those of a forest don't.
        """
        values = np.append(x, 0.0)
        row_starts = np.arange(len(x)) * x.shape[1]
        node = self.roots[:, None]
        for _ in range(self._depth):
            goes_right = values.take(
                row_starts + self.feature.take(node)
            ) > self.threshold.take(node)
            node = self._children.take(node + node + goes_right)
        return np.broadcast_to(self.value.take(node), (len(self), len(x))).T.copy()

    def _leaves_by_mask(self, x: np.ndarray) -> np.ndarray:
        """Strike out the leaves that each input rules out, which leaves one bit set per tree."""
        reachable, tables, leaf_values = self._masks
        alive = np.tile(reachable, (len(x), 1))
        for feature, (thresholds, survivors) in tables.items():
            alive &= survivors[np.searchsorted(thresholds, x[:, feature])]
        return leaf_values.take(alive + 256 * np.arange(len(self)))

    @cached_property
    def _masks(self) -> tuple | None:
        """Lookup tables for trees of up to eight leaves, after QuickScorer (Lucchese et al., SIGIR 2015).

        Boosted trees are that small, and score several times faster this way. Other trees give None.
        """
        tree, is_leaf = self._tree, self.feature == LEAF
        leaves_before = np.cumsum(is_leaf) - is_leaf
        leaf_number = leaves_before - leaves_before[self.roots][tree]
        entrances = np.bincount(
            np.concatenate([self.roots, self.left[~is_leaf], self.right[~is_leaf]])
        )
        if (
            leaf_number.max() >= 8
            or entrances.max() > 1
            or len(tree) * len(self) > MAX_MASK_BYTES
        ):
            return None

        below = (is_leaf << leaf_number).astype(np.uint8)
        for _ in range(7):
            below = below[self.left] | below[self.right]
        leaf_values = np.zeros((len(self), 256))
        leaf_values[tree[is_leaf], below[is_leaf]] = self.value[is_leaf]

        tables = {}
        for feature in np.unique(self.feature[~is_leaf]):
            nodes = np.flatnonzero(self.feature == feature)
            nodes = nodes[np.argsort(self.threshold[nodes])]
            # Row r stands for a value above the first r thresholds: those nodes go right and the rest go left.
            gone_right, gone_left = np.full(
                (2, len(nodes) + 1, len(self)), 255, np.uint8
            )
            gone_right[np.arange(len(nodes)) + 1, tree[nodes]] = ~below[
                self.left[nodes]
            ]
            gone_left[np.arange(len(nodes)), tree[nodes]] = ~below[self.right[nodes]]
            survivors = (
                np.bitwise_and.accumulate(gone_right)
                & np.bitwise_and.accumulate(gone_left[::-1])[::-1]
            )
            tables[feature] = (self.threshold[nodes], survivors)
        return below[self.roots], tables, leaf_values

    @cached_property
    def _by_outcomes(self) -> list[tuple] | None:
        """Per tree, its splits and the leaf for every pattern of their outcomes. None if one has over eight splits."""
        inner = np.flatnonzero(self.feature != LEAF)
        tables = []
        for root, splits in zip(
            self.roots,
            np.split(inner, np.searchsorted(inner, self.roots[1:])),
            strict=True,
        ):
            if len(splits) > 8:
                return None
            outcomes = np.arange(1 << len(splits))
            node = np.full(1 << len(splits), root)
            while (self.feature[node] != LEAF).any():
                node = self._children[
                    2 * node + (outcomes >> np.searchsorted(splits, node) & 1)
                ]
            tables.append(
                (
                    list(
                        zip(
                            self.feature[splits].tolist(),
                            self.threshold[splits].tolist(),
                        )
                    ),
                    self.value[node],
                )
            )
        return tables

    @cached_property
    def _tree(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self)), np.diff([*self.roots, len(self.feature)])
        )

    @cached_property
    def _depth(self) -> int:
        depth, nodes = 0, self.roots
        while len(nodes := nodes[self.feature[nodes] != LEAF]):
            depth = depth + 1
            nodes = np.union1d(self.left[nodes], self.right[nodes])
        return depth

    @cached_property
    def _children(self) -> np.ndarray:
        return np.column_stack([self.left, self.right]).ravel()
