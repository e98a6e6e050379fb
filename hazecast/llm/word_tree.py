"""Per-class binary trees with words as leaves, for a hierarchical softmax (Morin and Bengio, 2005)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hazecast.llm.words import lengths_to_offsets


class Paths(NamedTuple):
    """Flattened tree paths for a batch of words.

    `depths` holds each word's path length. Each step has an internal node (`forks`), a branch direction of -1 or 1
    (`sides`) and the node's `log_odds`.
    """

    depths: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def empty(cls, num_words: int) -> "Paths":
        """Return zero-length paths, for words in singleton classes."""
        return cls(
            np.zeros(num_words, np.intp),
            np.zeros(0, np.intp),
            *np.zeros((2, 0), np.float32)
        )

    def of(self, word_slice: slice) -> "Paths":
        step_slice = slice(
            self.depths[: word_slice.start].sum(), self.depths[: word_slice.stop].sum()
        )
        return Paths(
            self.depths[word_slice], *(values[step_slice] for values in self[1:])
        )


class WordTree(NamedTuple):
    """Each word's class, leaf index and root offset, and each internal node's count-based log-odds of branching right.

    Trees use a binary heap layout: a class of `n` words has internal nodes 1 to `n - 1`, followed by its leaves.
    The children of node `i` are `2i` and `2i + 1`.
    """

    classes: np.ndarray
    leaves: np.ndarray
    roots: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def from_counts(cls, classes: np.ndarray, counts: np.ndarray) -> "WordTree":
        """Build the trees from word counts. `classes` must be sorted in ascending order with no gaps in the ids."""
        class_sizes = np.bincount(classes)
        class_offsets = lengths_to_offsets(class_sizes)
        leaves = class_sizes[classes] + np.arange(len(classes)) - class_offsets[classes]
        log_odds = np.concatenate(
            [
                _log_odds(word_counts)
                for word_counts in np.split(counts, class_offsets[1:-1])
            ]
        )
        return cls(
            classes,
            leaves.astype(np.int32),
            class_offsets[classes] - classes,
            log_odds.astype(np.float32),
        )

    def paths(self, word_ids: np.ndarray) -> Paths:
        leaves = self.leaves[word_ids]
        depths = np.frexp(leaves)[1] - 1
        offsets = lengths_to_offsets(depths).astype(np.int32)
        nodes = leaves.repeat(depths) >> (
            np.arange(offsets[-1], dtype=np.int32) - offsets[:-1].repeat(depths)
        )
        parents = (self.roots[word_ids] - 1).repeat(depths) + (nodes >> 1)
        return Paths(
            depths,
            parents,
            (2 * (nodes & 1) - 1).astype(np.float32),
            self.log_odds.take(parents),
        )

    def by_leaf(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the indices that sort `word_ids` by leaf, grouping words with similar depths and shared ancestors."""
        return (
            np.sort(
                self.leaves.take(word_ids).astype(np.int64) << 32
                | np.arange(len(word_ids))
            )
            & 0xFFFFFFFF
        )

    def levels(self, word_ids: np.ndarray) -> Iterator[tuple[slice, Paths]]:
        """For each level from the leaves up, yield the slice of words not yet at the root and their next path step.

        `word_ids` must be sorted in `by_leaf` order.
        """
        leaves = self.leaves.take(word_ids)
        node_offsets = self.roots.take(word_ids) - 1
        for level in range(int(leaves[-1]).bit_length() - 1):
            active = slice(leaves.searchsorted(np.int32(2 << level)), None)
            nodes = leaves[active] >> level
            parents = node_offsets[active] + (nodes >> 1)
            signs = (2 * (nodes & 1) - 1).astype(np.float32)
            yield active, Paths(
                np.ones(len(parents), np.uint8),
                parents,
                signs,
                self.log_odds.take(parents),
            )


def _log_odds(counts: np.ndarray) -> np.ndarray:
    subtree_counts = np.concatenate([np.zeros(len(counts)), counts])
    for level in reversed(range(len(counts).bit_length())):
        nodes = np.arange(1 << level, min(2 << level, len(counts)))
        subtree_counts[nodes] = (
            subtree_counts[2 * nodes] + subtree_counts[2 * nodes + 1]
        )
    return np.log(subtree_counts[3::2] / subtree_counts[2::2])
