import random
from pathlib import Path
from string import ascii_lowercase

import pytest

import corpus_pipeline
from pulseloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    make_low_quality_text,
    make_prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tests.support.logs import append_log_file

BENCHMARK_ITEM = make_prose(500, 30)
CLEAN_TEXTS = [make_prose(seed, 120) for seed in range(40)]
LOW_QUALITY_TEXTS = [make_low_quality_text(seed) for seed in range(100, 124)]
GIBBERISH = "".join(random.Random(1).choices(f"{ascii_lowercase}    ", k=300))
INJECTED_TEXTS = [
    None,
    GIBBERISH,
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} kata",
    f"{make_prose(501)} {BENCHMARK_ITEM}",
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def corpus(inbox) -> str:
    texts = [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *INJECTED_TEXTS]
    append_log_file(
        inbox, DOCUMENTS, [(n, text, "north", "web") for n, text in enumerate(texts)]
    )
    append_log_file(inbox, LABELS, [(n, int(n < 40)) for n in range(10, 60)])
    return append_log_file(inbox, BENCHMARK, [(1, BENCHMARK_ITEM)])


def test_stages_drop_expected_rows_and_pipeline_resumes_after_failure(
    spark, corpus, out, monkeypatch
):
    def fail(*_):
        raise OSError("machine lost")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", (STAGES | {"decontamination": fail}).items()
    )
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, corpus, out)
    completed_stages = {stage_dir.name: fail for stage_dir in Path(out).iterdir()}
    assert set(completed_stages) == set(list(STAGES)[:3])

    monkeypatch.setattr(corpus_pipeline, "STAGES", (STAGES | completed_stages).items())
    tokens = corpus_pipeline.run(spark, corpus, out)
    stage_outputs = [spark.read.parquet(f"{out}/{name}") for name in list(STAGES)[:-1]]
    assert [collect_by_id(docs, "doc_id")[40:] for docs in stage_outputs] == [
        [*range(40, 64), 66, 67, 68],
        [66, 67, 68],
        [68],
        [],
    ]
    assert (
        collect_sorted_rows(stage_outputs[-1])
        == collect_sorted_rows(DOCUMENTS.read(spark, corpus))[:40]
    )
    assert collect_by_id(tokens, "doc_id") == list(range(40))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, corpus, name):
    assert STAGES[name](spark, make_df(spark, [], DOCUMENTS.schema), corpus).isEmpty()


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 12, 12, 13]),
        ("quality_classifier", [None, 12, 12, 13]),
        ("near_duplicates", [None, 10, 11, 12, 13]),
        ("decontamination", [None, 10, 11, 12, 12, 13]),
        ("byte_bpe", [None, 10, 11, 12, 12, 13]),
    ],
)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, corpus, name, kept):
    rows = [
        (None, make_prose(1)),
        (10, None),
        (11, ""),
        *[(12, make_prose(2), "north")] * 2,
    ]
    docs = make_df(spark, [*rows, (13, make_prose(3, 200_000))], DOCUMENTS.schema)
    docs = with_conflicting_columns(
        docs, "score", "label", "kept", "contaminated", "n_tokens", "id"
    )
    result = STAGES[name](spark, docs, corpus)
    assert collect_sorted_rows(result, "doc_id") == [(doc_id,) for doc_id in kept]
    assert name == "byte_bpe" or result.columns == docs.columns
