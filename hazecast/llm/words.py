"""Tokenize batches of texts into flat NumPy arrays. String operations run once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text `i` consists of the words `vocabulary[ids[offsets[i] : offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every token in the batch."""
        return self.vocabulary_hashes()[self.ids]


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text produces no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    empty_id = pc.index(encoded.dictionary, "").as_py()
    if empty_id < 0:
        return TokenizedTexts(encoded.dictionary, ids, offsets)
    empty_positions = np.flatnonzero(ids == empty_id)
    ids = ids[ids != empty_id]
    vocabulary = encoded.dictionary.filter(pc.not_equal(encoded.dictionary, ""))
    return TokenizedTexts(
        vocabulary,
        ids - (ids > empty_id),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def extract_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters, marks and digits. A null text produces no tokens."""
    raw_tokens = split_on_whitespace(texts)
    subtokens = split_on_whitespace(
        pc.replace_substring_regex(
            pc.utf8_lower(raw_tokens.vocabulary), r"[^\pL\pM\pN]+", " "
        )
    )
    counts = subtokens.lengths[raw_tokens.ids]
    ids = subtokens.ids[concat_ranges(subtokens.offsets[raw_tokens.ids], counts)]
    return TokenizedTexts(
        subtokens.vocabulary, ids, lengths_to_offsets(counts)[raw_tokens.offsets]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment id, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def extend_hashes(state: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the sequence hashes in `state`, each extended by one element from `hashes`."""
    state = (state ^ hashes) * HASH_MULTIPLIER
    return state ^ (state >> np.uint64(29))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive elements."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    state = np.zeros(num_ngrams, np.uint64)
    for offset in range(size):
        state = extend_hashes(state, hashes[offset : offset + num_ngrams])
    return state
