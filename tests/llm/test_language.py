import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from pulseloom.llm.language import (
    TextVectorizer,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents,
    make_df,
    make_prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, make_prose(seed, language=lang))
        for lang in SYLLABLES
        for seed in range(20)
    ]
    edge_cases = [(None, make_prose(1)), ("north", None), ("digits", "123"), rows[0]]
    return make_df(spark, rows + edge_cases, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples)


def test_text_vector_is_sum_of_products_of_rotated_letter_vectors():
    vectorizer = TextVectorizer(256)

    def to_bipolar_vector(letter: str) -> np.ndarray:
        return 1 - 2 * np.unpackbits(
            vectorizer.letter_vectors(np.array([ord(letter)]))
        ).astype(int)

    def reference_vector(text: str) -> np.ndarray:
        normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
        total = np.zeros(256, dtype=int)
        for (a, b, c), count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            total += (
                count.bit_length()
                * np.roll(to_bipolar_vector(a), 128)
                * np.roll(to_bipolar_vector(b), 64)
                * to_bipolar_vector(c)
            )
        return total

    large_alphabet = "".join(map(chr, range(0x4E00, 0x5100)))
    texts = ["Ab, ab  AB!", "", "7", "x", make_prose(1, 300, "east"), large_alphabet]
    vectors = vectorizer.bundle(vectorizer.trigrams(pa.array(texts)), len(texts))
    assert np.array_equal(vectors, [reference_vector(text) for text in texts])


def test_identifies_language_of_unseen_five_word_texts(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(40)]
    docs = make_documents(
        spark, [make_prose(1000 + seed, 5, lang) for seed, lang in enumerate(expected)]
    )
    assert model.languages == ["east", "north", "south"]
    assert collect_by_id(identify_languages(docs, model), "lang_pred") == expected


def test_prototypes_are_independent_of_partitioning(examples, model):
    assert np.array_equal(
        fit_languages(examples.repartition(5)).prototypes, model.prototypes
    )


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    long_text = make_prose(1, 2000, "south") + " " + make_prose(2, 300_000, "north")
    docs = make_documents(spark, [None, "", "12 + 3", long_text])
    docs = with_conflicting_columns(
        docs.union(docs.where("doc_id = 0")), "score", "LANG_PRED", "label"
    )
    rows = collect_by_id(
        identify_languages(docs, model), "lang_pred", "score", "label", "odd.name"
    )
    assert rows[:4] == [("und", 0.0, "mine", "mine")] * 4
    assert rows[4][0] == "north" and 0.5 < rows[4][1] <= 1


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_languages(
        make_df(spark, [("b", "kata"), ("a", "kata")], LABELLED_SCHEMA)
    )
    [(language, score)] = collect_by_id(
        identify_languages(make_documents(spark, ["kata"]), tied_model),
        "lang_pred",
        "score",
    )
    assert (language, score) == ("a", pytest.approx(1))


def test_filter_drops_other_languages_and_null_text_and_preserves_columns(spark, model):
    scripts = ("αβγδεζηθικλμ ", f"{ascii_lowercase}    ")
    unknown_language_texts = [
        "".join(random.Random(1).choices(letters, k=300)) for letters in scripts
    ]
    texts = [
        make_prose(50, 1),
        make_prose(51, 100_000, "south"),
        *unknown_language_texts,
        None,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "score")
    assert collect_by_id(filter_by_language(docs, model), "doc_id", "score") == [
        (0, "mine"),
        (1, "mine"),
    ]
    assert collect_by_id(filter_by_language(docs, model, ["south"]), "doc_id") == [1]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_languages(make_df(spark, [], LABELLED_SCHEMA))
    docs = make_documents(spark, ["kata", "1"])
    assert (
        collect_by_id(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_by_id(filter_by_language(docs, empty_model), "doc_id") == [0]
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(Exception, match="more than 1024 languages"):
        fit_languages(
            make_df(spark, [(str(n), "a") for n in range(1025)], LABELLED_SCHEMA),
            dimensions=256,
        )
