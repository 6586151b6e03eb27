"""Quality filtering with fixed rule thresholds, followed by an isolation forest.

The forest computes an anomaly score from ratios of each text's counts. The score threshold is
tuned on labelled documents, so no ratio needs a manually chosen cutoff.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.frames import (
    resolve_binary_labels,
    temp_column_name,
    with_computed_columns,
)
from pulseloom.llm.isolation_forest import SAMPLES_PER_TREE, IsolationForest
from pulseloom.llm.texts import (
    ASCII_SPACE,
    TokenizedTexts,
    is_run_start,
    character_table,
    to_code_points,
    offsets_to_doc_indices,
    split_words,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)
# Isolation forest features, as (numerator, denominator) column pairs.
RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
)

_SPACE, _OTHER, _SYMBOL, _LETTER, _CAPITAL = _KINDS = range(5)
# Number of candidate thresholds between 0 and 1. A power of two keeps them exact as floats.
_SCORE_STEPS = 1024


@dataclass(frozen=True)
class AnomalyFilter:
    """Filter that rejects documents whose `forest` anomaly score is at least `threshold`."""

    forest: IsolationForest
    threshold: float


def with_rule_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `COUNT_COLUMNS` and `base_failed` for each full text, overwriting them if present.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_lines`
    counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by trigrams that occur more than once in the text.
    `base_failed` flags texts with under `MIN_WORDS` words or over `MAX_REPEATED_PERCENT` repeated.
    Null text is treated as empty, so it fails. Each row is processed independently.
    """
    is_letter = character_table(pc.utf8_is_alpha)
    char_classes = np.where(is_letter, _LETTER, _OTHER).astype(np.uint8)
    char_classes[is_letter & character_table(pc.utf8_is_upper)] = _CAPITAL
    char_classes[list(SYMBOLS)], char_classes[list(ASCII_SPACE)] = _SYMBOL, _SPACE
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    counts_df = with_computed_columns(
        docs, text_col, lambda texts: _compute_text_counts(texts, char_classes), schema
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return counts_df.withColumn("base_failed", base_failed)


def fit_anomaly_filter(
    stats_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    n_trees: int = 100,
) -> AnomalyFilter:
    """Fit on the labelled rows that pass the base rules; `label_col` is 1 for good and 0 for bad.

    The forest is trained on at most 256 good rows per tree, sampled by a hash of `doc_id`. The
    threshold minimizes misclassifications over all labelled rows; ties use the middle candidate.
    Nothing is rejected unless both classes are present. `stats_df` is scanned twice.
    """
    passing_df = stats_df.where(~F.col("base_failed")).select("doc_id", *COUNT_COLUMNS)
    labelled_df = passing_df.join(resolve_binary_labels(labels_df, label_col), "doc_id")
    good_df = (
        labelled_df.where("label = 1")
        .select(F.xxhash64("doc_id"), _ratio_features())
        .toDF("draw", "rates")
    )
    sample = (
        good_df.orderBy("draw", "rates").limit(n_trees * SAMPLES_PER_TREE).toArrow()
    )
    forest = IsolationForest.grow(
        _to_feature_matrix(sample["rates"].combine_chunks()), n_trees
    )
    score_bin = F.floor(F.col("anomaly_score") * _SCORE_STEPS)
    histogram = np.zeros((2, _SCORE_STEPS + 1))
    for label, bin_index, count in (
        _with_anomaly_score(labelled_df, forest)
        .groupBy("label", score_bin)
        .count()
        .collect()
    ):
        histogram[label, bin_index] = count
    return AnomalyFilter(forest, _best_threshold(*histogram))


def apply_rules(stats_df: DataFrame, model: AnomalyFilter) -> DataFrame:
    """Add `anomaly_score` and a `kept` flag for rows passing the base rules and anomaly filter."""
    is_inlier = F.col("anomaly_score") < model.threshold
    return _with_anomaly_score(stats_df, model.forest).withColumn(
        "kept", ~F.col("base_failed") & is_inlier
    )


def _ratio_features() -> Column:
    return F.array(
        *[
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in RATIO_FEATURES
        ]
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(RATIO_FEATURES))


def _with_anomaly_score(stats_df: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batch(features: pa.Array) -> dict:
        return {"anomaly_score": forest.scores(_to_feature_matrix(features))}

    features_col = temp_column_name()
    features_df = stats_df.withColumn(features_col, _ratio_features())
    return with_computed_columns(
        features_df, features_col, score_batch, "anomaly_score double"
    ).drop(features_col)


def _best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    if not (bad_counts.any() and good_counts.any()):
        return math.inf
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / _SCORE_STEPS


def _compute_text_counts(
    texts: pa.Array, char_classes: np.ndarray
) -> Mapping[str, np.ndarray]:
    code_points, offsets = to_code_points(texts)
    flat_indices = (
        offsets_to_doc_indices(offsets) * len(_KINDS) + char_classes[code_points]
    )
    class_counts = (
        np.bincount(flat_indices, minlength=len(texts) * len(_KINDS))
        .reshape(len(texts), -1)
        .T
    )
    words = split_words(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(offsets) - class_counts[_SPACE],
        "n_symbols": class_counts[_SYMBOL],
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_letters": class_counts[_LETTER] + class_counts[_CAPITAL],
        "n_capitals": class_counts[_CAPITAL],
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    has_word = pc.not_equal(pc.ascii_trim(lines, ASCII_SPACE.decode()), "")
    doc_indices = pc.list_parent_indices(lines_by_doc).filter(has_word).to_numpy()
    line_ids = (
        lines.filter(has_word).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    distinct_line_docs = np.unique(line_ids * len(texts) + doc_indices) % len(texts)
    return tuple(
        np.bincount(indices, minlength=len(texts))
        for indices in (doc_indices, distinct_line_docs)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    doc_indices = offsets_to_doc_indices(words.bounds)
    word_ids = words.ids
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    group_ids = doc_indices[starts] * vocab_size + word_ids[starts]
    # Group each text's trigrams by one more word per pass, dropping singleton groups.
    for offset in (1, 2):
        keys = group_ids * vocab_size + word_ids[starts + offset]
        order = np.argsort(keys)
        is_group_start = is_run_start(keys[order])
        is_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        starts = starts[order[is_duplicate]]
        group_ids = np.cumsum(is_group_start)[is_duplicate]
    is_repeated = np.zeros(len(word_ids), dtype=bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(words.bounds) - 1)
