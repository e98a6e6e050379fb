"""Build sets of hashed word shingles and compare them within one tile of a similarity join."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.words import (
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    split_on_whitespace,
)

BITS_PER_SHINGLE = 4


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Set `i` is `hashes[offsets[i] : offsets[i + 1]]`, sorted and deduplicated."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> Iterator[np.ndarray]:
        offsets = self.offsets.tolist()
        return (self.hashes[start:end] for start, end in zip(offsets, offsets[1:]))


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingles after ASCII lowercasing.

    A text shorter than `width` words yields one shingle, and a text without words yields none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    starts = lengths_to_offsets(words.lengths + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.hashes()
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    multisets = ShingleSets(
        ngram_hashes(padded, width)[concat_ranges(starts[:-1], counts)],
        lengths_to_offsets(counts),
    )
    for multiset in multisets.each():
        multiset.sort()
    is_first_occurrence = np.diff(multisets.hashes, prepend=np.uint64(0)) != 0
    is_first_occurrence[multisets.offsets[:-1][counts > 0]] = True
    return ShingleSets(
        multisets.hashes[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[multisets.offsets],
    )


def build_bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, in which every member flips the bit it hashes to.

    Shared members cancel when two bitmaps are XORed, so the popcount is a lower bound on the symmetric difference size.
    """
    num_bits = 64 * (BITS_PER_SHINGLE * max(map(len, sets)) // 64 + 1)
    parities = (
        np.bincount((members % num_bits).astype(np.int64), minlength=num_bits) & 1
        for members in sets
    )
    return np.stack([np.packbits(parity.astype(bool)) for parity in parities]).view(
        np.uint64
    )


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the exact intersection size of two sorted arrays."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def find_spanning_edges(
    sets: list[np.ndarray],
    labels: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over probe-target pairs with at least `percent`% Jaccard similarity.

    Sets with equal `labels` are already in the same connected component and aren't compared, so a group of
    near-duplicates costs about one intersection per member.
    """
    sizes = np.array([len(members) for members in sets])
    bitmaps = build_bitmap_signatures(sets)
    labels = labels.copy()
    visited = np.zeros(len(sets), bool)
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            is_target & (labels != labels[probe]) & ~(visited & is_target[probe])
        )
        size_sums = sizes[candidates] + sizes[probe]
        hamming_dist = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sums - hamming_dist) // 2, np.minimum(sizes[candidates], sizes[probe])
        )
        for target in candidates[(100 + percent) * max_overlap >= percent * size_sums]:
            if labels[target] == labels[probe]:
                continue
            if (100 + percent) * overlap(sets[probe], sets[target]) >= percent * (
                sizes[probe] + sizes[target]
            ):
                labels[labels == labels[target]] = labels[probe]
                yield probe, target
        visited[probe] = True
