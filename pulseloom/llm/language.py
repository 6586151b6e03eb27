"""Language identification using hyperdimensional computing (random indexing).

Each letter maps to a random bipolar vector. A trigram is encoded by binding its three letters:
their vectors are rotated by position and multiplied element-wise. A text vector is the sum (bundle)
of its trigram vectors, and a language prototype is the sum of its text vectors. Each document is
assigned the language whose prototype has the highest cosine similarity. See Joshi, Halseth and
Kanerva, "Language geometry using random indexing" (2016).

Term frequency is scaled sublinearly: a trigram that occurs `n` times in a text has weight
`1 + floor(log2 n)`, so a single repeated word cannot dominate the vector.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.frames import (
    Batches,
    limit_arrow_batch_size,
    temp_column_name,
    with_computed_columns,
)
from pulseloom.llm.texts import (
    is_run_start,
    pad_with_spaces,
    character_table,
    chunks,
    to_code_points,
    mix64,
    offsets_to_doc_indices,
)

UNDETERMINED = "und"
# Caps the number of prototypes, the only data collected to the driver and sent to tasks.
MAX_LANGUAGES = 1024
# A text is unrecognised if it scores below this fraction of the expected score for its length.
MIN_TYPICAL_SCORE_RATIO = 1 / 3

_BYTE_COUNTER_LIMIT = 255


class Trigrams(NamedTuple):
    """Weighted trigrams, each encoded as an integer whose three digits index into `alphabet`."""

    owners: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    alphabet: np.ndarray

    def totals(self, n_docs: int) -> np.ndarray:
        return np.bincount(self.owners, self.weights, n_docs).astype(np.int32)

    def regrouped(self, group_ids: np.ndarray) -> "Trigrams":
        """Aggregate trigrams by document group. Bundling is linear, so weights can be summed."""
        n_codes = len(self.alphabet) ** 3
        keys, inverse = np.unique(
            group_ids[self.owners] * n_codes + self.codes, return_inverse=True
        )
        weights = np.bincount(inverse, self.weights).astype(np.int32)
        return Trigrams(*np.divmod(keys, n_codes), weights, self.alphabet)


class TextVectorizer:
    """Encodes texts as vectors, ignoring case and treating non-letters as word separators."""

    def __init__(self, dimensions: int):
        if dimensions < 256 or dimensions % 64:
            raise ValueError(
                "the dimensions must be a multiple of 64, and at least 256"
            )
        self.dimensions = dimensions
        self._is_letter = character_table(pc.utf8_is_alpha)

    def trigrams(self, texts: pa.Array) -> Trigrams:
        code_points, offsets = to_code_points(pad_with_spaces(pc.utf8_lower(texts)))
        is_letter = self._is_letter[code_points]
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]
        doc_indices = offsets_to_doc_indices(offsets)[keep_mask]
        is_present = np.bincount(code_points) > 0
        alphabet = np.flatnonzero(is_present)
        digits = (np.cumsum(is_present) - 1)[code_points]
        base = len(alphabet)
        keys = (
            (doc_indices[:-2] * base + digits[:-2]) * base + digits[1:-1]
        ) * base + digits[2:]
        keys, counts = np.unique(
            keys[doc_indices[:-2] == doc_indices[2:]], return_counts=True
        )
        return Trigrams(*np.divmod(keys, base**3), np.frexp(counts)[1], alphabet)

    def letter_vectors(self, letters: np.ndarray, rotations: int = 0) -> np.ndarray:
        """Return a bit-packed vector per code point. A set bit means -1, so XOR multiplies."""
        lanes = np.roll(np.arange(self.dimensions // 64, dtype=np.uint64), rotations)
        return mix64(mix64(letters.astype(np.uint64))[:, None] + lanes).view(np.uint8)

    def bundle(self, trigrams: Trigrams, n_docs: int) -> np.ndarray:
        """Return the weighted sum of trigram vectors, one row per document or document group."""
        order = np.lexsort((trigrams.weights, trigrams.owners))
        doc_indices = trigrams.owners[order]
        weights = trigrams.weights[order]
        a, b, c = np.unravel_index(trigrams.codes[order], [len(trigrams.alphabet)] * 3)
        first, second, third = (
            self.letter_vectors(trigrams.alphabet, n) for n in (2, 1, 0)
        )
        is_segment_start = is_run_start(
            doc_indices, weights, np.arange(len(order)) // _BYTE_COUNTER_LIMIT
        )
        negative_counts = np.zeros((n_docs, self.dimensions), dtype=np.int32)
        for start, stop in pairwise(
            [*np.flatnonzero(is_segment_start).tolist(), len(order)]
        ):
            trigram_vectors = (
                first[a[start:stop]] ^ second[b[start:stop]] ^ third[c[start:stop]]
            )
            bit_counts = np.add.reduce(
                np.unpackbits(trigram_vectors, axis=1), dtype=np.uint8
            )
            negative_counts[doc_indices[start]] += weights[start] * bit_counts
        return trigrams.totals(n_docs)[:, None] - 2 * negative_counts


@dataclass(frozen=True)
class LanguageModel:
    """The prototype vector and total trigram weight of each language, sorted by language."""

    languages: Sequence[str]
    prototypes: np.ndarray
    weights: np.ndarray
    profiler: TextVectorizer

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the columns added by `identify_languages`."""
        labels = np.array([*self.languages, UNDETERMINED])
        trigrams = self.profiler.trigrams(texts)
        weights = trigrams.totals(len(texts))
        nearest = np.full(len(texts), -1)
        scores = expected_scores = np.zeros(len(texts))
        if self.languages:
            vectors = self.profiler.bundle(trigrams, len(texts)).astype(float)
            text_norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1)
            prototype_norms = np.linalg.norm(self.prototypes, axis=1)
            projections = vectors @ self.prototypes.T / prototype_norms
            nearest = projections.argmax(axis=1)
            scores = projections.max(axis=1) / text_norms
            # On average, each in-language trigram adds `norm / weight` to the projection.
            expected_scores = np.minimum(
                weights * (prototype_norms / self.weights)[nearest] / text_norms, 1
            )
        noise_margin = 3 / math.sqrt(self.profiler.dimensions)
        return {
            "lang_pred": labels[np.where(weights > 0, nearest, -1)],
            "score": scores.clip(0, 1),
            "recognised": (weights > 0)
            & (scores + noise_margin >= MIN_TYPICAL_SCORE_RATIO * expected_scores),
        }


def fit_languages(
    docs: DataFrame, text: str = "text", label: str = "lang", dimensions: int = 2048
) -> LanguageModel:
    """Fit one prototype vector per language from the labelled documents.

    Each task emits only one vector per language, and integer sums make the result independent of
    partitioning. Rows with a null label or no letters are ignored, and duplicate rows count each
    time. Fails if there are more than `MAX_LANGUAGES` distinct labels.
    """
    # Store the total trigram weight as an extra vector element.
    vectorizer = TextVectorizer(dimensions)
    width = dimensions + 1

    def aggregate_partition(batches: Batches) -> Batches:
        sums = defaultdict(lambda: np.zeros(width, dtype=np.int64))
        for batch in batches:
            labels = batch["label"].dictionary_encode()
            languages = labels.dictionary.to_pylist()
            language_ids = labels.indices.to_numpy().astype(int)
            _check_language_count(len({*sums, *languages}))
            for chunk in chunks(batch["text"]):
                trigrams = vectorizer.trigrams(chunk).regrouped(language_ids)
                language_ids = language_ids[len(chunk) :]
                columns = vectorizer.bundle(trigrams, len(languages)), trigrams.totals(
                    len(languages)
                )
                for language, vector in zip(languages, np.column_stack(columns)):
                    sums[language] += vector
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch(
                    {"label": [language] * width, "at": range(width), "sum": vector}
                )

    limit_arrow_batch_size(docs.sparkSession)
    labelled_docs = docs.select(
        F.col(label).alias("label"), F.col(text).alias("text")
    ).dropna()
    partial_sums = labelled_docs.mapInArrow(
        aggregate_partition, "label string, at bigint, sum bigint"
    )
    total_sums = partial_sums.groupBy("label", "at").agg(F.sum("sum").alias("sum"))
    sums_table = total_sums.limit(MAX_LANGUAGES * width + 1).toArrow()
    _check_language_count(math.ceil(sums_table.num_rows / width))
    sums_table = sums_table.sort_by([("label", "ascending"), ("at", "ascending")])
    sums = sums_table["sum"].to_numpy().astype(float).reshape(-1, width)
    return LanguageModel(
        sums_table["label"].unique().to_pylist(), sums[:, :-1], sums[:, -1], vectorizer
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite `lang_pred`, `score` (cosine similarity, 0 to 1) and `recognised`.

    `recognised` is false if the score is well below that expected for the text's length, as with
    gibberish or an unknown script. An unseen language may be classified as its closest relative.
    Each row is scored independently on its full text, and ties go to the first language in sort
    order. Texts that are null or contain no letters get `und`, 0 and false. If the model has no
    languages, all other texts get `und`, 0 and true.
    """
    schema = "lang_pred string, score double, recognised boolean"
    return with_computed_columns(docs, text, model.predict, schema)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Return the rows `identify_languages` recognises, unchanged, limited to `languages` if set."""
    accepted_col = temp_column_name()

    def compute_filter_mask(texts: pa.Array) -> dict:
        predictions = model.predict(texts)
        return {
            accepted_col: predictions["recognised"]
            & (languages is None or np.isin(predictions["lang_pred"], languages))
        }

    flagged_docs = with_computed_columns(
        docs, text, compute_filter_mask, f"{accepted_col} boolean"
    )
    return flagged_docs.where(F.col(accepted_col)).drop(accepted_col)


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
