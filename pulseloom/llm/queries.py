"""Queries that run each operator with standard settings on the full corpus in `input_dir`."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.llm.bpe import PACKED_ID, encode_and_decode
from pulseloom.llm.chats import format_chats
from pulseloom.llm.decontamination import find_contamination
from pulseloom.llm.html_extraction import extract_main_text
from pulseloom.llm.language import fit_languages, identify_languages
from pulseloom.llm.near_duplicates import Similarity, group_near_duplicates
from pulseloom.llm.quality_classifier import fit_quality, score_quality
from pulseloom.llm.quality_rules import (
    apply_rules,
    fit_anomaly_filter,
    with_rule_statistics,
)
from pulseloom.llm.sharding import LookupTable, write_shards
from pulseloom.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    PAGES,
    is_held_out,
    read_repartitioned,
)
from pulseloom.llm.vocabulary import Vocabulary
from pulseloom.llm.warc import write_archive
from pulseloom.plans.reuse import materialize
from pulseloom.session import parallelism

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with prototypes fitted without the `held_out` rows."""
    docs = read_repartitioned(DOCUMENTS, spark, input_dir).withColumn(
        "held_out", is_held_out()
    )
    model = fit_languages(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def formatted_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of longer ones."""
    return format_chats(CONVERSATIONS.read(spark, input_dir))


def document_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write the documents to `shards` shards, keyed by document ID, and read them back."""
    return write_shards(
        DOCUMENTS.read(spark, input_dir), LookupTable.numbered(shards), output_dir
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their two-word shingles."""
    docs = read_repartitioned(DOCUMENTS, spark, input_dir)
    return group_near_duplicates(docs, Similarity(shingle_words=2))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the `held_out` labels."""
    docs = read_repartitioned(DOCUMENTS, spark, input_dir).withColumn(
        "held_out", is_held_out()
    )
    model = fit_quality(docs, read_training_labels(spark, input_dir))
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages, read them all back through the URL index, and return record metadata."""
    pages = PAGES.read(spark, input_dir)
    archive = write_archive(pages, output_dir)
    records = archive.read(archive.index.of_urls(pages))
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_repartitioned(PAGES, spark, input_dir))


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item IDs."""
    docs = read_repartitioned(DOCUMENTS, spark, input_dir)
    contamination_df = find_contamination(docs, BENCHMARK.read(spark, input_dir))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and anomaly filter."""
    docs = read_repartitioned(DOCUMENTS, spark, input_dir).select("doc_id", "text")
    stats_df = materialize(with_rule_statistics(docs).drop("text"))
    model = fit_anomaly_filter(stats_df, read_training_labels(spark, input_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # Repartition: these rows are so small that size-based partitions would overload scoring tasks.
    scored_df = apply_rules(stats_df.repartition(parallelism(spark)), model)
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    return tokenize_round_trip(
        read_repartitioned(DOCUMENTS, spark, input_dir), tokenizer_dir
    ).drop("token_ids")


def tokenize_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return token digests and packed `token_ids`. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    vocabulary = Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
    return encode_and_decode(docs, vocabulary, packed=True).select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / PACKED_ID.itemsize).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return LABELS.read(spark, input_dir).where(~is_held_out())
