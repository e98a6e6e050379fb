"""A SentencePiece model as a weighted finite-state transducer, vectorised over batches of inputs with NumPy.

The input is composed with three transducers. The normaliser is deterministic and yields one string. The lexicon is a
trie that consumes characters and emits a piece when it returns to the root, with a fallback arc that emits the bytes
of any out-of-vocabulary character. The grammar weights each piece given the previous one. The encoding is the shortest
path through the resulting lattice in the tropical semiring.

A unigram model weights a piece by its negated score. The scores of a BPE model are merge ranks, which are not additive
along a path. However, a sequence is a BPE encoding if and only if merging leaves each adjacent pair separate, so its
grammar gives those pairs weight 0 and all others infinity (Berglund, Martens and van der Merwe, 2024).
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.piece_model import (
    BPE,
    BYTE,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
)
from hazecast.llm.words import lengths_to_offsets, concat_ranges

_CODE_BITS = 21
# Unigram penalty for an unknown character, added to the cost of the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class _Arcs(NamedTuple):
    """Arcs of a lattice whose states are the positions between characters."""

    start: np.ndarray
    end: np.ndarray
    label: np.ndarray


class Transducer:
    """SentencePiece encoder. Arc labels are piece ids, plus one extra label for the fallback arc."""

    def __init__(self, model: PieceModel):
        entries = list(enumerate(zip(model.pieces, model.kinds)))
        labels = {
            piece.replace(SPACE_SYMBOL, " "): label
            for label, (piece, kind) in entries
            if kind == NORMAL
        }
        byte_ids = {
            int(piece[1:-1], 16): label
            for label, (piece, kind) in entries
            if kind == BYTE
        }
        self._prefix = model.add_dummy_prefix
        self._squeeze = model.remove_extra_spaces
        self._fallback = len(model.pieces)
        self._unknown = model.kinds.index(UNKNOWN)
        self._byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if byte_ids
            else None
        )
        self._within_words = not any(" " in piece.lstrip(" ") for piece in labels)
        self._grammar = (_MergeGrammar if model.algorithm == BPE else _UnigramGrammar)(
            labels, model.scores
        )

        prefixes = [
            "",
            *sorted(
                {piece[:size] for piece in labels for size in range(1, len(piece) + 1)}
            ),
        ]
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._transitions = pd.Index(
            [
                states[prefix[:-1]] << _CODE_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._output = np.array(
            [labels.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text. If no piece spans a word boundary, each distinct word is encoded once."""
        data, text_offsets = strings_to_bytes(self._normalise(texts.fill_null("")))
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._within_words:
            is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = bytes_to_strings(data, word_offsets).dictionary_encode()

        ids, id_offsets = self._encode_all(words.dictionary)
        indices = words.indices.to_numpy()
        counts = np.diff(id_offsets)[indices]
        offsets = lengths_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            offsets,
            ids[concat_ranges(id_offsets[indices], counts)],
            mask=texts.is_null(),
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self._squeeze:
            texts = pc.replace_substring_regex(
                pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), f" {SPACE_SYMBOL}"), " +", " "
            )
        texts = pc.replace_substring(texts, SPACE_SYMBOL, " ")
        return pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, " " * self._prefix),
        )

    def _encode_all(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all words and each word's offset into them."""
        data, byte_offsets = strings_to_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        word_offsets = np.searchsorted(char_starts, byte_offsets)
        path = self._shortest_path(
            self._compose(code_points, word_offsets), len(code_points)
        )

        unknown = np.flatnonzero(path.label == self._fallback)
        counts = np.ones(len(path.label), np.int64)
        if self._byte_ids is None:
            consecutive = unknown[1:][np.diff(unknown) == 1]
            counts[consecutive[~np.isin(path.start[consecutive], word_offsets)]] = 0
            fallback_ids = self._unknown
        else:
            counts[unknown] = (
                char_starts[path.end[unknown]] - char_starts[path.start[unknown]]
            )
            fallback_ids = self._byte_ids[
                data[concat_ranges(char_starts[path.start[unknown]], counts[unknown])]
            ]
        ids = np.repeat(path.label, counts)
        ids[ids == self._fallback] = fallback_ids
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(path.start, word_offsets)],
        )

    def _compose(self, code_points: np.ndarray, word_offsets: np.ndarray) -> _Arcs:
        """Compose the words with the lexicon into a lattice, traversing the trie from every position at once."""
        word_ends = np.repeat(word_offsets[1:], np.diff(word_offsets))
        start = np.arange(len(code_points), dtype=np.int32)
        state = np.zeros(len(code_points), np.int64)
        arcs, depth = [], 0
        while depth == 0 or len(start):
            state = (
                self._transitions.get_indexer(
                    state << _CODE_BITS | code_points[start + depth]
                )
                + 1
            )
            label, depth = self._output[state], depth + 1
            if depth == 1:
                label[label < 0] = self._fallback
            matched = np.flatnonzero(label >= 0)
            arcs.append((start[matched], start[matched] + depth, label[matched]))
            active = np.flatnonzero((state > 0) & (start + depth < word_ends[start]))
            start, state = start[active], state[active]
        return _Arcs(*map(np.concatenate, zip(*arcs)))

    def _shortest_path(self, arcs: _Arcs, length: int) -> _Arcs:
        """Return the shortest path through the lattice.

        Every path visits the cut vertices (states that no arc spans), so segments between them are relaxed in parallel.
        """
        states = np.arange(length + 1, dtype=np.int32)
        span_deltas = np.bincount(arcs.start + 1, minlength=length + 1) - np.bincount(
            arcs.end, minlength=length + 1
        )
        is_cut_vertex = np.cumsum(span_deltas) == 0
        segment_start = np.maximum.accumulate(np.where(is_cut_vertex, states, 0))
        depth = arcs.end - segment_start[arcs.start]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        # State 0 has no incoming arcs, so it can represent the start of every segment.
        source = np.where(is_cut_vertex, 0, states)[arcs.start]
        starts, sources, ends, labels = (
            column[order] for column in (arcs.start, source, arcs.end, arcs.label)
        )

        distance = np.where(states == 0, 0.0, np.inf)
        prev_state = np.zeros_like(states)
        prev_label = np.full_like(states, self._fallback)
        layer_offsets = lengths_to_offsets(np.bincount(depth)[1:]).tolist()
        for layer in map(slice, layer_offsets, layer_offsets[1:]):
            source, end, label = sources[layer], ends[layer], labels[layer]
            cost = distance[source] + self._grammar.weights(prev_label[source], label)
            np.minimum.at(distance, end, cost)
            best = np.flatnonzero(cost == distance[end])
            prev_state[end[best]], prev_label[end[best]] = (
                starts[layer][best],
                label[best],
            )

        visited = is_cut_vertex.copy()
        frontier = np.flatnonzero(is_cut_vertex)
        while len(
            frontier := prev_state[frontier][~is_cut_vertex[prev_state[frontier]]]
        ):
            visited[frontier] = True
        end = np.flatnonzero(visited)[1:]
        return _Arcs(prev_state[end], end, prev_label[end])


class _UnigramGrammar:
    def __init__(self, labels: dict[str, int], scores: list[float]):
        min_score = min(scores[label] for label in labels.values())
        self._costs = -np.array([*scores, min_score - _UNKNOWN_PENALTY])

    def weights(self, _prev_label: np.ndarray, label: np.ndarray) -> np.ndarray:
        return self._costs[label]


class _MergeGrammar:
    """BPE grammar defining which pieces may be adjacent. The full table would be huge, so arcs are expanded lazily.

    Stores each piece's merge history: the rank of every merge, and the piece's first and last part before that merge.
    """

    _FEW = 32
    _MAX_REMEMBERED = 100_000

    def __init__(self, labels: dict[str, int], scores: list[float]):
        self._width = len(scores) + 1
        rank_by_piece = {piece: -scores[label] for piece, label in labels.items()}
        merges = {
            labels[piece[:split]] * self._width + labels[piece[split:]]: rank
            for piece, rank in rank_by_piece.items()
            for split in range(1, len(piece))
            if piece[:split] in labels and piece[split:] in labels
        }
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_ranks = np.array([*merges.values(), math.inf])

        histories = [[(math.inf, len(scores), len(scores))]] * self._width
        self._own_weight = np.zeros(self._width)
        for piece, label in labels.items():
            parts, histories[label] = list(piece), []
            while True:
                ranks = [
                    rank_by_piece.get(left + right, math.inf)
                    for left, right in zip(parts, parts[1:])
                ]
                rank = min(ranks, default=math.inf)
                histories[label].append(
                    (rank, *(labels.get(parts[end], len(scores)) for end in (0, -1)))
                )
                if rank == math.inf:
                    break
                pos = ranks.index(rank)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._own_weight[label] = 0.0 if len(parts) == 1 else math.inf
        self._history = lengths_to_offsets(
            np.array([len(history) for history in histories])
        )
        self._rank, self._first, self._last = map(
            np.array, zip(*(step for history in histories for step in history))
        )
        self._remembered: dict[bytes, np.ndarray] = {}

    def weights(self, prev_label: np.ndarray, label: np.ndarray) -> np.ndarray:
        pairs = prev_label.astype(np.int64) * self._width + label
        if len(pairs) > self._FEW or len(self._remembered) > self._MAX_REMEMBERED:
            codes, unique_pairs = pd.factorize(pairs)
            return self._expand(unique_pairs)[codes]
        # Cache small lookups: a long run of one character requests the same few pairs at every position.
        if (key := pairs.tobytes()) not in self._remembered:
            self._remembered[key] = self._expand(pairs)
        return self._remembered[key]

    def _expand(self, pairs: np.ndarray) -> np.ndarray:
        """Compute the weight of each pair, which is infinite if a merge crosses the boundary between its pieces.

        Both pieces' merges are replayed in rank order, leftmost first on ties.
        """
        prev_label, label = np.divmod(pairs, self._width)
        weights = self._own_weight[label]
        pending = np.arange(len(pairs))
        left = self._history[prev_label]
        right = self._history[label]
        while len(pending):
            cross_rank = self._merge_ranks[
                self._merges.get_indexer(
                    self._last[left] * self._width + self._first[right]
                )
            ]
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            is_merged = (cross_rank < left_rank) & (cross_rank <= right_rank)
            weights[pending[is_merged]] = math.inf
            active = np.flatnonzero(
                ~is_merged & (np.minimum(left_rank, right_rank) < math.inf)
            )
            left_first = left_rank[active] <= right_rank[active]
            pending = pending[active]
            left = left[active] + left_first
            right = right[active] + ~left_first
        return weights


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and each string's offset into them."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `strings_to_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
