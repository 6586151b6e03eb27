"""A fastText-style document quality classifier using supervised subword embeddings.

Each word and each of its character n-grams is hashed to a learned embedding. The embeddings are
averaged per document, and a softmax layer outputs the probability of the positive (high-quality)
class. See Joulin et al., "Bag of tricks for efficient text classification" (2017).

A bag of words cannot detect consecutive repeated words, so all such pairs share one additional
embedding. The model is trained on a bounded sample and then applied to all rows without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.llm.frames import (
    resolve_binary_labels,
    temp_column_name,
    with_computed_columns,
)
from pulseloom.llm.texts import (
    pad_with_spaces,
    chunks,
    to_code_points,
    offsets_to_doc_indices,
    split_words,
)

THRESHOLD = 0.3

BUCKET_BITS = 18
LONGEST_NGRAM = 4

_BAG_CHUNK_BYTES = 2**17
_REPEATED_WORD = 2**BUCKET_BITS
_NUM_EMBEDDINGS = _REPEATED_WORD + 1
# Weight a repeat about as much as the word's n-grams, or the model overfits to those instead.
_REPEAT_WEIGHT = 8
# The 32-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at `max_rows` full texts and `max_bytes` in total."""

    max_rows: int = 5000
    max_bytes: int = 16 * 2**20
    dimensions: int = 8
    steps: int = 25_000
    learning_rate: float = 1.0
    seed: int = 1


class QualityModel:
    """Per-bucket `embeddings`, `output` weights for both classes, and the positive label rate."""

    def __init__(
        self, embeddings: np.ndarray, output: np.ndarray, positive_rate: float
    ):
        self.embeddings = embeddings
        self.output = output
        self.good_share = positive_rate
        # The output layer is linear, so it can be applied before averaging, once per bucket.
        self._margins = embeddings @ (output[1] - output[0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's positive-class probability, or 0 if it contains no words."""
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for doc_indices, buckets in extract_subword_features(texts):
            sums += np.bincount(doc_indices, self._margins[buckets], len(texts))
            counts += np.bincount(doc_indices, minlength=len(texts))
        probabilities = (1 + np.tanh(sums / np.maximum(counts, 1) / 2)) / 2
        return np.where(
            counts > 0,
            probabilities if 0 < self.good_share < 1 else self.good_share,
            0.0,
        )


def extract_subword_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document indices and hash buckets of all occurrences of each feature type."""
    words = split_words(texts)
    doc_indices = offsets_to_doc_indices(words.bounds)
    yield doc_indices, (words.hashes() >> (64 - BUCKET_BITS)).astype(np.uint32)
    repeat_doc_indices = doc_indices[1:][
        (words.ids[1:] == words.ids[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ]
    yield repeat_doc_indices.repeat(_REPEAT_WEIGHT), np.full(
        len(repeat_doc_indices) * _REPEAT_WEIGHT, _REPEATED_WORD
    )

    code_points, offsets = to_code_points(pad_with_spaces(texts))
    in_word = (code_points != ord(" ")) & (
        (code_points < ord("\t")) | (code_points > ord("\r"))
    )
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))
    doc_indices = offsets_to_doc_indices(offsets)
    hashes = code_points * _HASH_MULTIPLIER
    has_no_inner_space = np.ones(len(code_points), dtype=bool)
    for size in range(2, LONGEST_NGRAM + 1):
        hashes = (hashes[:-1] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
        # An n-gram may start or end with a space, but must not span multiple words.
        has_no_inner_space = (
            has_no_inner_space[:-1] & in_word[size - 2 : -1]
            if size > 2
            else has_no_inner_space[:-1]
        )
        starts = np.flatnonzero(
            has_no_inner_space if size > 2 else in_word[:-1] | in_word[1:]
        )
        yield doc_indices[starts], hashes[starts] >> (32 - BUCKET_BITS)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on documents whose `doc_id` has a `label` of 1 (high quality) or 0 (low quality).

    Sampling uses a hash of the id, so it is independent of partitioning. Other labels and null ids
    are ignored. Duplicate ids count once, with the lexicographically greatest text and the minimum
    label. If the sample has only one class, the model predicts that class for every non-blank text.
    If it is empty, every non-blank text passes.
    """
    sample = _sample_training_data(
        docs.select("doc_id", F.col(text).alias("text")), labels, label, training
    )
    targets = sample["label"].to_numpy()
    text_chunks = (
        chunk
        for texts in sample["text"].chunks
        for chunk in chunks(texts, _BAG_CHUNK_BYTES)
    )
    bags = [bag for chunk in text_chunks for bag in _iter_feature_bags(chunk)]
    positive_rate = float(targets.mean()) if bags else 1.0
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((_NUM_EMBEDDINGS, training.dimensions), dtype=np.float32)
    output = rng.standard_normal((2, training.dimensions), dtype=np.float32)
    steps = training.steps if 0 < positive_rate < 1 else 0
    for step, row in enumerate(rng.integers(max(len(bags), 1), size=steps)):
        buckets, frequencies = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        logits = output @ doc_embedding
        errors = -np.exp(logits - np.logaddexp.reduce(logits))
        errors[targets[row]] += 1
        errors *= training.learning_rate * (1 - step / steps)
        embeddings[buckets] = vectors + np.outer(frequencies, errors @ output)
        output += np.outer(errors, doc_embedding)
    return QualityModel(embeddings, output, positive_rate)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add or overwrite `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0).

    Each row is scored independently on its full text. Null, empty and blank texts score 0.
    """
    scored_docs = with_computed_columns(
        docs, text, lambda texts: {"score": model.scores(texts)}, "score double"
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that `score_quality` would classify as high quality, unchanged."""
    score_col = temp_column_name()
    scored_docs = with_computed_columns(
        docs,
        text,
        lambda texts: {score_col: model.scores(texts)},
        f"{score_col} double",
    )
    return scored_docs.where(F.col(score_col) >= threshold).drop(score_col)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, label: str, training: TrainingConfig
) -> pa.Table:
    """Collect a bounded training sample, selecting ids first so only sampled texts are shuffled."""
    id_hash = F.xxhash64("doc_id")
    text_bytes = F.zeroifnull(F.octet_length("text"))
    matched_labels = resolve_binary_labels(labels, label).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_docs = docs.join(
        F.broadcast(matched_labels.orderBy(id_hash).limit(training.max_rows)), "doc_id"
    )
    # Exclude oversized texts so that no single document exhausts the byte budget.
    eligible_docs = sampled_docs.where(text_bytes <= training.max_bytes // 16)
    texts = eligible_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    with_cumulative_bytes = texts.withColumn(
        "bytes", F.sum(text_bytes).over(Window.orderBy(id_hash))
    )
    return (
        with_cumulative_bytes.where(F.col("bytes") <= training.max_bytes)
        .toArrow()
        .sort_by("doc_id")
    )


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    keys = np.concatenate(
        [
            doc_indices * _NUM_EMBEDDINGS + buckets
            for doc_indices, buckets in extract_subword_features(texts)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    buckets = (keys % _NUM_EMBEDDINGS).astype(np.int32)
    counts = counts.astype(np.float32)
    for start, stop in pairwise(
        keys.searchsorted(np.arange(len(texts) + 1) * _NUM_EMBEDDINGS)
    ):
        yield buckets[start:stop], counts[start:stop] / counts[start:stop].sum()
