"""Ingest the comma-separated feeds and the web server access log. Reruns overwrite the tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.session import concurrent_writers
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.access_log import parse_requests
from pulseloom.sources.feeds import FIELD_TYPES, LAYOUTS, parse_mixed_feeds
from pulseloom.sources.parsed import select_quarantined, select_valid
from pulseloom.sources.tables import ACCESS_LOG, FEED_LINES
from pulseloom.storage import scratch_folder

QUARANTINE = "quarantine"

_FILE_KEY = ["feed", "file_name"]


def ingest_access_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load access log lines into the `requests` table, and quarantine malformed lines.

    Downstream jobs can then skip parsing. Each request has `seq`, `ip`, `user_name`, `ts`, `method`
    and `url`, and each quarantined line has a rejection `reason`.
    """
    with JobRun(spark, output_dir) as run:
        parsed = parse_requests(ACCESS_LOG.read(spark, input_dir))
        run.write_all(
            {
                "requests": select_valid(parsed),
                QUARANTINE: select_quarantined(parsed, "seq"),
            }
        )
    return run.read("requests")


def ingest_delimited_feeds(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each feed's valid lines into a typed table named after it, and quarantine the rest.

    Returns the union of all feed tables.
    """
    with JobRun(spark, output_dir) as run, _stage_parsed_feeds(
        spark, input_dir
    ) as parsed:
        _write_tables(run, parsed, parsed)
    tables = [run.read(feed).withColumn("feed", F.lit(feed)) for feed in LAYOUTS]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return unioned.select("seq", "feed", *FIELD_TYPES)


def ingest_files_strict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only files with no invalid lines, and return the validation result for every file.

    Use this when a partial load is worse than skipping the file. The `verdicts` table has one row
    per feed and file, with `total_lines`, `bad_lines`, `first_bad_seq` and `accepted`.
    """
    with JobRun(spark, output_dir) as run, _stage_parsed_feeds(
        spark, input_dir
    ) as parsed:
        validation_results = parsed.groupBy(*_FILE_KEY).agg(
            F.count("*").alias("total_lines"),
            F.count("reason").alias("bad_lines"),
            F.min(F.when(F.isnotnull("reason"), F.col("seq"))).alias("first_bad_seq"),
            (F.count("reason") == 0).alias("accepted"),
        )
        run.write("verdicts", validation_results)
        rejected_files = run.read("verdicts").where("NOT accepted")
        _write_tables(run, parsed.join(rejected_files, _FILE_KEY, "anti"), parsed)
    return run.read("verdicts")


@contextmanager
def _stage_parsed_feeds(spark: SparkSession, input_dir: str) -> Iterator[DataFrame]:
    """Parse lines once and stage them partitioned by `target`, so each output can prune on it."""
    parsed = parse_mixed_feeds(FEED_LINES.read(spark, input_dir))
    is_invalid = F.isnotnull("reason")
    routed = parsed.withColumns(
        {
            "line": F.when(is_invalid, F.col("line")),
            "target": F.when(is_invalid, QUARANTINE).otherwise(F.col("feed")),
        }
    )
    with scratch_folder(spark) as scratch:
        with concurrent_writers(spark, len(LAYOUTS) + 1):
            routed.write.parquet(scratch.path, mode="append", partitionBy="target")
        yield spark.read.schema(routed.schema).parquet(scratch.path)


def _write_tables(run: JobRun, accepted: DataFrame, parsed: DataFrame) -> None:
    tables = {
        feed: accepted.where(F.col("target") == feed).select("seq", *fields)
        for feed, fields in LAYOUTS.items()
    }
    bad_lines = parsed.where(F.col("target") == QUARANTINE)
    run.write_all(
        {**tables, QUARANTINE: select_quarantined(bad_lines, "seq", *_FILE_KEY)}
    )
