"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word's embedding is the sum of the embeddings of its character n-grams and of the word itself, so an unseen
misspelling still shares most of them. Word embeddings are mean-pooled per text and fed to a linear softmax classifier.
Both layers are trained jointly on a bounded sample of labelled texts. Scoring takes one pass and needs no shuffle.
"""

import io
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.frames import union_all
from hazecast.llm.batches import share, with_computed_columns
from hazecast.llm.optimizer import Adam
from hazecast.llm.relational import settle, unique_column_name
from hazecast.llm.words import (
    TokenizedTexts,
    extend_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    extract_lowercase_words,
    concat_ranges,
)

NUM_BUCKETS = 1 << 20
EMBEDDING_DIM = 8
NGRAM_SIZES = range(3, 8)
# Mean pooling includes this many zero vectors, so that a single word can't dominate the score of a very short text.
PADDING_WORDS = 50

_SAMPLE_SCHEMA = pa.schema(
    {"luck": pa.int64(), "text": pa.string(), "toxic": pa.int32()}
)


class ToxicityModel(NamedTuple):
    """Sparse model parameters. `vectors` has one non-zero embedding per entry of `buckets`, up to `NUM_BUCKETS`."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. The logits are linear, so weights are applied before pooling."""
        margins = np.zeros(NUM_BUCKETS)
        margins[self.buckets] = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        words = extract_lowercase_words(texts)
        word_margins = _scatter_add(
            _hash_subwords(words), margins, len(words.vocabulary)
        )
        margin_sums = np.bincount(
            lengths_to_segment_ids(words.lengths), word_margins[words.ids], len(texts)
        )
        return _sigmoid(
            margin_sums / (words.lengths + PADDING_WORDS)
            + self.biases[1]
            - self.biases[0]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 3_000,
    max_bytes_per_class: int = 10 << 20,
) -> ToxicityModel:
    """Train on the `docs` labelled 0 or 1 in `labels` (`doc_id`, `toxic`), using only their text as input.

    Whole texts are sampled by hash up to the per-class row and byte limits, then reweighted to the true class balance.
    Invalid labels, null labels and null ids are ignored. Rows are deduplicated, and conflicting labels for an id
    resolve to toxic. With no labels every text scores near 0; with a single class it scores near that class.
    """
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("luck", F.xxhash64("doc_id", "text"))
    labelled = (
        texts.select("doc_id", "luck", F.octet_length("text").alias("bytes"))
        .join(doc_labels, "doc_id")
        .distinct()
    )
    labelled = settle(labelled, "labelled")
    counts = dict(labelled.groupBy("toxic").count().collect())

    eligible = labelled.where(F.col("bytes") <= max_bytes_per_class)
    candidates = union_all(
        eligible.where(F.col("toxic") == label).orderBy("luck").limit(max_per_class)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("luck"))
    sample_keys = candidates.select(
        "luck", "toxic", cumulative_bytes.alias("filled")
    ).where(F.col("filled") <= max_bytes_per_class)
    sample = (
        texts.join(F.broadcast(sample_keys), "luck")
        .select("luck", "text", "toxic")
        .distinct()
    )
    model_rows = (
        sample.repartition(1)
        .mapInArrow(partial(_fit_sample, counts=counts), "model binary")
        .collect()
    )
    if not model_rows:
        return fit_subword_bags(pa.array([], pa.string()), np.zeros(0), np.zeros(0))
    return ToxicityModel(**np.load(io.BytesIO(model_rows[0].model)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability that each document's full `text` is toxic.

    Null texts and texts without words get the bias-only score. Rows are scored independently, so identical texts get
    the same score, null ids have no effect and empty input gives empty output. Other columns pass through.
    """
    broadcast_model = share(docs.sparkSession, model)
    return with_computed_columns(
        docs,
        "text",
        pa.schema({output_col: pa.float64()}),
        lambda texts: [broadcast_model.value.scores(texts)],
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving the input columns."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )


def fit_subword_bags(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    steps: int = 60,
    learning_rate: float = 0.5,
    sparsity: float = 0.25,
) -> ToxicityModel:
    """Minimise the weighted cross-entropy with Adam. A group-lasso penalty keeps uninformative subwords at zero."""
    words = extract_lowercase_words(texts)
    word_subword_pairs = list(_hash_subwords(words))
    is_seen = (
        sum(
            np.bincount(buckets, minlength=NUM_BUCKETS)
            for _, buckets in word_subword_pairs
        )
        > 0
    )
    buckets = np.flatnonzero(is_seen)
    bucket_to_row = np.cumsum(is_seen, dtype=np.int32) - 1
    word_subword_pairs = [
        (word_ids, bucket_to_row[bucket_ids])
        for word_ids, bucket_ids in word_subword_pairs
    ]
    subword_word_pairs = [(rows, word_ids) for word_ids, rows in word_subword_pairs]
    text_word_keys, term_counts = np.unique(
        lengths_to_segment_ids(words.lengths) << 32 | words.ids, return_counts=True
    )
    pair_text_ids = text_word_keys >> 32
    pair_word_ids = text_word_keys & 0xFFFFFFFF
    term_freqs = term_counts / (words.lengths[pair_text_ids] + PADDING_WORDS)
    sample_weights = sample_weights / sample_weights.sum()

    prior = np.clip(sample_weights @ labels, 1e-3, 1 - 1e-3)
    vectors = np.zeros((len(buckets), EMBEDDING_DIM), np.float32)
    weights = np.random.default_rng(0).normal(size=(EMBEDDING_DIM, 2))
    biases = np.log([1 - prior, prior])
    if not len(buckets):
        return ToxicityModel(buckets, vectors, weights, biases)

    optimizer = Adam([vectors, weights, biases], learning_rate)
    # Scale the penalty by each subword's gradient noise. Adding the median regularises subwords seen only once.
    noise = np.bincount(
        pair_word_ids,
        (term_freqs * sample_weights[pair_text_ids]) ** 2,
        len(words.vocabulary),
    )
    noise = np.sqrt(_scatter_add(subword_word_pairs, noise, len(buckets)))
    penalty = sparsity * (noise + np.median(noise))[:, None]
    for step in range(steps):
        # Decay the learning rate over the second half: at the full rate, gradient and penalty updates oscillate.
        optimizer.rate = learning_rate * min(1, 2 * (1 - step / steps))
        weight_diff = (weights[:, 1] - weights[:, 0]).astype(np.float32)
        word_margins = _scatter_add(
            word_subword_pairs, vectors @ weight_diff, len(words.vocabulary)
        )
        margins = (
            np.bincount(
                pair_text_ids, word_margins[pair_word_ids] * term_freqs, len(texts)
            )
            + biases[1]
            - biases[0]
        )

        errors = (_sigmoid(margins) - labels) * sample_weights
        word_errors = np.bincount(
            pair_word_ids, errors[pair_text_ids] * term_freqs, len(words.vocabulary)
        )
        subword_errors = _scatter_add(
            subword_word_pairs, word_errors, len(buckets)
        ).astype(np.float32)
        class_signs = np.array([-1.0, 1.0])
        gradients = [
            np.outer(subword_errors, weight_diff),
            np.outer(subword_errors @ vectors, class_signs),
            errors.sum() * class_signs,
        ]
        step_sizes = optimizer.step(gradients)[0]

        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
        vectors *= np.maximum(
            1
            - penalty
            * np.linalg.norm(weight_diff)
            * step_sizes
            / np.maximum(norms, 1e-12),
            0,
        )
    is_nonzero = vectors.any(axis=1)
    return ToxicityModel(buckets[is_nonzero], vectors[is_nonzero], weights, biases)


def _fit_sample(
    batches: Iterator[pa.RecordBatch], counts: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    """Fit on the sample, reweighted to the full class sizes in `counts`, and yield the serialised model."""
    sample = pa.Table.from_batches(
        (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
    ).sort_by("luck")
    labels = sample["toxic"].to_numpy()
    class_weights = np.array([counts.get(0, 0), counts.get(1, 0)]) / np.maximum(
        np.bincount(labels, minlength=2), 1
    )
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **fit_subword_bags(
            sample["text"].combine_chunks(), labels, class_weights[labels]
        )._asdict(),
    )
    yield pa.record_batch({"model": [buffer.getvalue()]})


def _hash_subwords(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word ids, bucket ids) for whole words and their character n-grams, with "<" and ">" as boundaries."""

    def to_bucket_pairs(
        word_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return word_ids.astype(np.int32), hashes.astype(np.int32) & (NUM_BUCKETS - 1)

    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    code_points = np.frombuffer(
        f"<{'><'.join(vocabulary)}>".encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) + 2
    starts = lengths_to_offsets(lengths)[:-1]
    yield to_bucket_pairs(np.arange(len(vocabulary)), words.vocabulary_hashes())
    hash_state = np.zeros(len(code_points), np.uint64)
    for size in range(1, max(NGRAM_SIZES) + 1):
        last_chars = code_points[size - 1 :]
        hash_state = extend_hashes(hash_state[: len(last_chars)], last_chars)
        if size in NGRAM_SIZES:
            counts = np.maximum(lengths - size + 1, 0)
            yield to_bucket_pairs(
                lengths_to_segment_ids(counts),
                hash_state[concat_ranges(starts, counts)],
            )


def _scatter_add(
    index_pairs: Iterable[tuple[np.ndarray, np.ndarray]], values: np.ndarray, size: int
) -> np.ndarray:
    """Sum `values[source]` by target index over all (target, source) index pairs."""
    return sum(
        np.bincount(targets, values.take(sources), size)
        for targets, sources in index_pairs
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the sigmoid of a logit difference, which is the class 1 probability of a two-class softmax."""
    return np.exp(-np.logaddexp(0, -margins))
