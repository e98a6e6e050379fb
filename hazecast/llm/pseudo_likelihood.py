"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) under a model trained on the whole corpus.

Each word is masked in turn, and a window network predicts it from its left and right context using a hierarchical
softmax: first its class (a frequency band), then each branch of a binary tree over the words in that band.
Out-of-vocabulary words form one extra class, whose probability is split according to their exact corpus counts.

Training runs for one epoch: replicas are trained in parallel on shards of bounded size, then averaged. Only the
network and the most frequent words are broadcast. The counts of all other words stay in a table and are joined.
Texts are tokenized once. Counting, training and scoring all read the materialized word hashes.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.batches import (
    PACKED_BLOCK_SCHEMA,
    to_packed_blocks,
    pieces,
    share,
    sum_vectors,
    with_computed_columns,
)
from hazecast.llm.masked_network import PADDING_ID, Network, build_contexts
from hazecast.llm.relational import shuffle_cleanup, settle
from hazecast.llm.word_tree import WordTree
from hazecast.llm.words import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    extract_lowercase_words,
)

MAX_FREQUENT_WORDS = 1 << 18
WORDS_PER_SHARD = 1 << 20
AVERAGING_ROUNDS = 2
NUM_CLASSES = 32
# The most frequent words each get a dedicated embedding. All others are hashed into the same number of shared ones.
NUM_DEDICATED_EMBEDDINGS = 2048
# Training runs one task per shard, up to this limit.
MAX_TASKS = 100_000
# Parameter deltas are summed as integer multiples of this unit, so the sum is order-independent.
_FIXED_POINT_UNIT = 2.0**-20


class Vocabulary(NamedTuple):
    """The `frequent` words in rank order, with their hierarchical softmax tree.

    The tree's last word represents all rare words. `log_rare_share` is the log of one occurrence's share of that class.
    """

    frequent: pd.Index
    tree: WordTree
    log_rare_share: float
    class_shares: np.ndarray


class LanguageModel(NamedTuple):
    """A trained model. `counts` holds the `count` of every `word` (a 64-bit hash) that occurs more than once."""

    vocabulary: Vocabulary
    network: Network
    counts: DataFrame


def score_corpus(
    docs: DataFrame,
    max_vocab_size: int = MAX_FREQUENT_WORDS,
    words_per_shard: int = WORDS_PER_SHARD,
    num_rounds: int = AVERAGING_ROUNDS,
) -> DataFrame:
    """Train a language model on `docs` and score them with it, scanning the texts once.

    Equivalent to `train_language_model` followed by `score_documents`, including edge cases.
    """
    hashed_df = settle(_hash_documents(docs), "hashed-words")
    return _score_hashed(
        hashed_df,
        _train_on_hashed(hashed_df, max_vocab_size, words_per_shard, num_rounds),
    )


def train_language_model(
    docs: DataFrame,
    max_vocab_size: int = MAX_FREQUENT_WORDS,
    words_per_shard: int = WORDS_PER_SHARD,
    num_rounds: int = AVERAGING_ROUNDS,
) -> LanguageModel:
    """Count all words in `docs` and train the network on them, split over `num_rounds` rounds of parameter averaging.

    Words are lowercased runs of letters and digits. Shards are assigned by a hash of id and text, so the model doesn't
    depend on partitioning or cluster size. Duplicate rows add to the word counts but are deduplicated for training.
    Null and empty texts contribute nothing, and an empty table yields a model in which every word is unseen.
    """
    return _train_on_hashed(
        settle(_hash_documents(docs), "hashed-words"),
        max_vocab_size,
        words_per_shard,
        num_rounds,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` (sum of natural logs) and `pseudo_perplexity` for each row.

    Unseen words get a count of 1. A null text, or one without words, has no tokens, a log-likelihood of 0 and a null
    perplexity. Texts are never truncated. Rows are scored independently, regardless of id, so identical texts get the
    same score and empty input gives empty output. Other columns are ignored.
    """
    return _score_hashed(_hash_documents(docs), model)


def _hash_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `luck` (a hash of id and text) and `words` (packed 64-bit word hashes) for each row."""
    keyed_df = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("luck"), "text")
    return with_computed_columns(
        keyed_df, "text", pa.schema({"words": pa.binary()}), _pack_words, drop=["text"]
    )


def _pack_words(texts: pa.Array) -> list:
    words = extract_lowercase_words(texts)
    return [
        [
            doc_hashes.tobytes()
            for doc_hashes in np.split(words.hashes(), words.offsets[1:-1])
        ]
    ]


def _unpack_words(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and the concatenated word hashes."""
    return pc.binary_length(packed).to_numpy() // 8, np.frombuffer(
        b"".join(packed.to_pylist()), np.int64
    )


def _train_on_hashed(
    hashed_df: DataFrame, max_vocab_size: int, words_per_shard: int, num_rounds: int
) -> LanguageModel:
    batch_counts = hashed_df.select("words").mapInArrow(
        _count_words, "word long, count long"
    )
    counts = settle(
        batch_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    total_words = counts.agg(F.sum("count")).first()[0] or 0
    vocabulary = _build_vocabulary(
        _get_most_frequent_words(counts, max_vocab_size), total_words
    )

    vocabulary_bc = share(hashed_df.sparkSession, vocabulary)
    network = Network.untrained(
        2 * NUM_DEDICATED_EMBEDDINGS + 1,
        vocabulary.class_shares,
        len(vocabulary.tree.log_odds),
    )
    num_shards = max(math.ceil(total_words / words_per_shard / num_rounds), 1)
    sharded_df = hashed_df.select(
        "words",
        "luck",
        F.pmod(F.shiftright("luck", 32), num_shards).cast("int").alias("shard"),
    )
    for round_idx in range(num_rounds):
        round_df = sharded_df.where(
            F.pmod("luck", num_rounds) == round_idx
        ).repartitionById(min(num_shards, MAX_TASKS), "shard")
        with shuffle_cleanup(hashed_df.sparkSession):
            sums = sum_vectors(
                _train_shards(round_df.distinct(), vocabulary_bc, network),
                len(network.flat()) + 1,
            )
        network = network.with_flat(
            network.flat() + sums[1:] * _FIXED_POINT_UNIT / max(sums[0], 1)
        )
    return LanguageModel(vocabulary, network, counts.where("count > 1"))


def _score_hashed(hashed_df: DataFrame, model: LanguageModel) -> DataFrame:
    model_bc = share(hashed_df.sparkSession, (model.vocabulary, model.network))
    schema = pa.schema(
        {"n_tokens": pa.int64(), "known": pa.float64(), "rare": pa.list_(pa.int64())}
    )
    indexed_df = hashed_df.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), "words"
    )
    scored_df = settle(
        with_computed_columns(
            indexed_df,
            "words",
            schema,
            partial(_score_batch, model=model_bc),
            drop=["words"],
        ),
        "scored-texts",
    )
    rare_correction_df = (
        scored_df.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(F.sum(F.log("count")).alias("bonus"))
    )
    log_likelihood = F.col("known") + F.zeroifnull("bonus")
    perplexity = F.exp(-F.try_divide(log_likelihood, F.col("n_tokens")))
    return scored_df.join(rare_correction_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        perplexity.alias("pseudo_perplexity"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches, "words", 32 << 20):
        word_counts = pc.value_counts(_unpack_words(chunk["words"])[1])
        yield pa.record_batch(word_counts.flatten(), names=["word", "count"])


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most `limit` words, most frequent first.

    Words with equal counts are included or excluded together, which avoids sorting the full table.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(limit)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= limit
    ]
    frequent_df = (
        counts.where(F.col("count") >= int(top_counts[-1]))
        if len(top_counts)
        else counts.limit(0)
    )
    return frequent_df.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )


def _build_vocabulary(frequent: pa.Table, total_words: int) -> Vocabulary:
    counts = frequent["count"].to_numpy()
    bands = lengths_to_offsets(counts)[:-1] * (NUM_CLASSES - 1) // max(counts.sum(), 1)
    classes = np.unique(np.append(bands, NUM_CLASSES), return_inverse=True)[1]
    # The last class reserves one count for unseen words. Rare words are scored with a count of 1, then corrected by
    # the join with their actual counts.
    masses = np.bincount(classes, np.append(counts, total_words - counts.sum() + 1))
    tree = WordTree.from_counts(classes, np.append(counts, 1))
    return Vocabulary(
        pd.Index(frequent["word"].to_numpy()),
        tree,
        -math.log(masses[-1]),
        masses / masses.sum(),
    )


class _Examples(NamedTuple):
    lengths: np.ndarray
    hashes: np.ndarray
    ranks: np.ndarray
    contexts: np.ndarray


def _build_examples(packed: pa.Array, vocabulary: Vocabulary) -> _Examples:
    lengths, hashes = _unpack_words(packed)
    ranks = vocabulary.frequent.get_indexer(hashes)
    is_dedicated = (ranks >= 0) & (ranks < NUM_DEDICATED_EMBEDDINGS)
    input_ids = (
        PADDING_ID
        + 1
        + np.where(
            is_dedicated,
            ranks,
            NUM_DEDICATED_EMBEDDINGS + hashes % NUM_DEDICATED_EMBEDDINGS,
        )
    )
    return _Examples(lengths, hashes, ranks, build_contexts(input_ids, lengths))


def _train_shards(
    sharded_df: DataFrame, vocabulary_bc: Broadcast, network: Network
) -> DataFrame:
    """Train on each shard and return a vector of its weight (word count in thousands) and weighted parameter deltas."""

    def train_shard(shard: pa.Table) -> pa.Table:
        examples = _build_examples(
            shard.sort_by("luck")["words"].combine_chunks(), vocabulary_bc.value
        )
        trained = network.trained(
            examples.contexts, examples.ranks, vocabulary_bc.value.tree
        )
        deltas = np.round((trained.flat() - network.flat()) / _FIXED_POINT_UNIT).astype(
            np.int64
        )
        return to_packed_blocks(
            np.append(1, deltas), math.ceil(len(examples.ranks) / 1000)
        )

    return sharded_df.groupBy("shard").applyInArrow(train_shard, PACKED_BLOCK_SCHEMA)


def _score_batch(packed: pa.Array, model: Broadcast) -> list:
    """Return each text's word count, log-likelihood (assuming a count of 1 for rare words) and rare word hashes."""
    vocabulary, network = model.value
    lengths, hashes, ranks, contexts = _build_examples(packed, vocabulary)
    log_probs = (
        network.word_log_probabilities(contexts, ranks, vocabulary.tree)
        + (ranks < 0) * vocabulary.log_rare_share
    )
    rare_words = pa.ListArray.from_arrays(
        lengths_to_offsets(ranks < 0)[lengths_to_offsets(lengths)], hashes[ranks < 0]
    )
    return [
        lengths,
        np.bincount(lengths_to_segment_ids(lengths), log_probs, len(lengths)),
        rare_words,
    ]
