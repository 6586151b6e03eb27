"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes the previous stage's output and the directory of the corpus tables. All but the
last return a subset of their input rows, unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.llm.decontamination import decontaminate
from pulseloom.llm.language import fit_languages, filter_by_language
from pulseloom.llm.near_duplicates import drop_near_duplicates
from pulseloom.llm.quality_classifier import fit_quality, filter_by_quality
from pulseloom.llm.queries import tokenize_round_trip, read_training_labels
from pulseloom.llm.tables import BENCHMARK, DOCUMENTS
from pulseloom.storage import staging_folder, output_folder


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or clearly match none of the corpus languages."""
    return filter_by_language(docs, fit_languages(docs))


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier to the labels, and drop low-quality documents and those without words."""
    return filter_by_quality(
        docs, fit_quality(docs, read_training_labels(spark, sf_dir))
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return decontaminate(docs, BENCHMARK.read(spark, sf_dir))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return tokenize_round_trip(docs)


STAGES = [
    ("language_id", in_known_languages),
    ("quality_classifier", of_good_quality),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("byte_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each output is written as Parquet to `<output_dir>/<stage>` and read back. It is published
    only when complete, so a rerun on the same directory resumes after the last completed stage.
    """
    output_root = output_folder(spark, output_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        if not (output_root / name).exists():
            with staging_folder(output_root) as staging:
                stage(spark, docs, sf_dir).write.parquet(
                    staging.location.path, mode="append"
                )
                staging.publish_as(output_root / name)
        docs = spark.read.parquet((output_root / name).path)
    return docs
