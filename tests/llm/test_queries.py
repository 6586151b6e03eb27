"""Validate queries on the sample corpus against reference SQL or held-out ground truth."""

import hashlib
import html
import re

import pytest

from pulseloom.llm import queries, sql
from pulseloom.llm.tables import (
    DOCUMENTS,
    LABELS,
    PAGES,
    is_held_out,
    read_repartitioned,
)
from tests.llm.corpus import collect_by_id
from tests.support.compare import assert_matches_sql


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def fraction_matching(df, condition: str) -> float:
    return df.selectExpr(f"avg(int({condition}))").first()[0]


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.formatted_chats, sql.MAXIMAL_CHATS, id="chats"),
        pytest.param(
            queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS, id="near copies"
        ),
        pytest.param(queries.archived_pages, sql.ARCHIVED_PAGES, id="archive"),
        pytest.param(
            queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION, id="benchmark"
        ),
    ],
)
def test_results_match_sql(spark, data_dir, query, statement):
    folder = str(data_dir / "sf0.001")
    assert assert_matches_sql(query(spark, folder), statement, folder) > 0


def test_language_accuracy_on_held_out_documents(spark, folder):
    predictions_df = queries.document_languages(spark, folder).join(
        DOCUMENTS.read(spark, folder), "doc_id"
    )
    assert (
        fraction_matching(predictions_df.where("held_out"), "lang_pred = lang") >= 0.98
    )


def test_quality_classifier_accuracy_on_held_out_documents(spark, folder):
    predictions_df = queries.quality_scores(spark, folder).join(
        LABELS.read(spark, folder), "doc_id"
    )
    assert (
        fraction_matching(predictions_df.where("held_out"), "predicted = quality")
        >= 0.97
    )


def test_quality_rules_accuracy_on_held_out_documents(spark, folder):
    predictions_df = queries.quality_verdicts(spark, folder).join(
        LABELS.read(spark, folder), "doc_id"
    )
    held_out_df = predictions_df.where(is_held_out()).where("NOT base_failed")
    assert fraction_matching(held_out_df, "int(kept) = quality") >= 0.97


def test_extracted_text_matches_article_content(spark, folder):
    pages = collect_by_id(PAGES.read(spark, folder), "html", key="page_id")
    articles = [
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages
    ]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert (
        collect_by_id(queries.page_texts(spark, folder), "text", key="page_id")
        == expected
    )


def test_sharding_and_tokenization_round_trip(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = collect_by_id(DOCUMENTS.read(spark, folder), "text")
    assert (
        collect_by_id(queries.document_shards(spark, folder, shards=4), "text") == texts
    )
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
    assert (
        collect_by_id(queries.token_digests(spark, folder), "decoded_sha256") == digests
    )


def test_repartitions_large_file_but_not_small_file(spark, data_dir):
    small_df, large_df = (
        read_repartitioned(DOCUMENTS, spark, str(data_dir / sf))
        for sf in ("sf0.001", "sf0.1")
    )
    partition_counts = [
        df.selectExpr("spark_partition_id()").distinct().count()
        for df in (small_df, large_df)
    ]
    assert partition_counts == [1, spark.sparkContext.defaultParallelism]
