import random
import re
from collections import Counter

import numpy as np
import pytest

from pulseloom.llm.isolation_forest import IsolationForest
from pulseloom.llm.quality_rules import (
    apply_rules,
    fit_anomaly_filter,
    with_rule_statistics,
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
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_statistics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_statistics_match_reference_with_edge_cases_and_conflicting_columns(spark):
    rng = random.Random(1)
    pieces = ["a ", "a ", "A ", "b\n", "é#", "\n", "\r\n", "\t", "\xa0", "<😀> "]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(300)]
    distinct = [str(number) for number in range(50)]
    half_repeated = distinct[:15] * 2 + distinct[15:45]
    texts += map(" ".join, [distinct, distinct[1:], half_repeated, half_repeated[:-1]])
    texts += [None, "", texts[0], make_prose(1, 200_000)]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "n_words", "base_failed"
    )
    assert collect_by_id(with_rule_statistics(docs), *BASE_COLUMNS) == [
        base_statistics(t or "") for t in texts
    ]


def test_isolation_forest_score_increases_with_distance():
    train_points = np.random.default_rng(1).normal(size=(2000, 3)) * [1, 1, 0]
    test_points = np.array([[0, 0, 0], [2, 2, 0], [5, 5, 0], [50, 50, 0], [0, 0, 1.0]])
    centre, edge, outlier, far_outlier, off_plane = IsolationForest.grow(
        train_points, 50
    ).scores(test_points)
    assert centre < 0.5 < edge < outlier < far_outlier < 1
    assert off_plane > 0.7


def test_calibrated_filter_rejects_unseen_low_quality_text_and_keeps_prose(spark):
    true_labels = [seed % 5 > 0 for seed in range(400)]
    texts = [
        make_prose(seed) if label else make_low_quality_text(seed)
        for seed, label in enumerate(true_labels)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, make_prose(1, 10), None]), "label", "kept"
    )
    labels = [*enumerate(map(int, true_labels[:200])), (None, 0), (1, None), (2, 1)]
    statistics = with_rule_statistics(docs)
    model = fit_anomaly_filter(statistics, make_df(spark, labels, LABELS_SCHEMA))
    confusion_matrix = Counter(
        zip(
            [*true_labels, False, False],
            collect_by_id(apply_rules(statistics, model), "kept"),
        )
    )
    assert (
        confusion_matrix[False, False] == 82
        and confusion_matrix[True, True] >= 0.99 * 320
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0)]])
def test_only_base_rules_apply_with_fewer_than_two_classes(spark, labels):
    statistics = with_rule_statistics(
        make_documents(spark, [make_prose(1), make_low_quality_text(4), "short"])
    )
    model = fit_anomaly_filter(statistics, make_df(spark, labels, LABELS_SCHEMA))
    assert collect_by_id(apply_rules(statistics, model), "kept") == [True, True, False]


def test_handles_empty_input(spark):
    statistics = with_rule_statistics(make_documents(spark, []))
    model = fit_anomaly_filter(statistics, make_df(spark, [(0, 1)], LABELS_SCHEMA))
    assert apply_rules(statistics, model).isEmpty()
