import numpy as np
import pyarrow as pa
import pytest

from pulseloom.llm.quality_classifier import (
    TrainingConfig,
    fit_quality,
    filter_by_quality,
    score_quality,
    extract_subword_features,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_df,
    make_low_quality_text,
    make_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING = TrainingConfig(steps=6000)


def make_labelled_texts(seeds: range) -> tuple[list[str], list[int]]:
    labels = [int(seed % 3 > 0) for seed in seeds]
    return [
        make_prose(seed) if label else make_low_quality_text(seed)
        for seed, label in zip(seeds, labels)
    ], labels


@pytest.fixture(scope="module")
def examples(spark):
    texts, labels = make_labelled_texts(range(120))
    edge_cases = [(None, 1), (1, None), (2, 7), (3, 1), (120, 1), (999, 0)]
    docs = make_documents(spark, [*texts, None])
    return docs.union(docs.limit(3)), make_df(
        spark, [*enumerate(labels), *edge_cases], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality(*examples, training=FAST_TRAINING)


def features(texts: list[str], row_index: int) -> list[int]:
    feature_groups = extract_subword_features(pa.array(texts))
    return sorted(
        np.concatenate(
            [
                buckets[row_indices == row_index]
                for row_indices, buckets in feature_groups
            ]
        )
    )


def test_word_features_are_independent_of_context():
    assert len(features(["abc"], 0)) == 1 + 4 + 3 + 2
    assert features(["x", "abc \n\té", "y"], 1) == sorted(
        features(["abc"], 0) + features(["é"], 0)
    )
    repetition_features = [
        set(features([f"{word} {word}"], 0)) - set(features([word] * 2, 1))
        for word in "éx"
    ]
    assert repetition_features[0] == repetition_features[1] != set()


def test_score_is_softmax_of_projected_mean_embedding(model):
    text = f"{make_prose(1, 30)} {make_low_quality_text(4, 20)}"
    logits = model.output @ model.embeddings[features([text], 0)].mean(axis=0)
    expected = np.exp(logits[1]) / np.exp(logits).sum()
    assert model.scores(pa.array([text])) == pytest.approx([expected], abs=1e-4)


def test_classifies_unseen_documents(spark, model):
    texts, labels = make_labelled_texts(range(1000, 1120))
    assert (
        collect_by_id(score_quality(make_documents(spark, texts), model), "predicted")
        == labels
    )


def test_bounded_training_sample_is_independent_of_partitioning(examples, model):
    docs, labels = examples
    config = TrainingConfig(max_rows=40, max_bytes=16_000, steps=200)
    first_model, second_model = (
        fit_quality(docs.repartition(n), labels, training=config) for n in (1, 4)
    )
    assert np.array_equal(first_model.embeddings, second_model.embeddings)
    assert (
        0
        < first_model.embeddings.any(axis=1).sum()
        < model.embeddings.any(axis=1).sum() / 2
    )


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    texts = [
        None,
        "",
        " \n",
        f"{make_prose(1, 2000)} {make_low_quality_text(4, 200_000)}",
        make_prose(2),
        make_prose(2),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "score", "predicted", "label"
    )
    scores = collect_by_id(score_quality(docs, model), "score")
    assert scores[:3] == [0, 0, 0] and scores[3] < 0.3 <= scores[4] == scores[5] <= 1
    assert collect_by_id(filter_by_quality(docs, model), "doc_id", "score") == [
        (4, "mine"),
        (5, "mine"),
    ]
    assert score_quality(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 1.0), ([(0, 1)], 1.0), ([(0, 0)], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = make_documents(spark, [make_prose(1), make_low_quality_text(1)])
    model = fit_quality(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert collect_by_id(score_quality(docs, model), "score") == [score, score]
