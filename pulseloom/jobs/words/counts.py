"""Word count jobs. Lines are split on single spaces, and words are compared by exact match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.text import without_carriage_return
from pulseloom.functions.user_defined import join_tokens
from pulseloom.operators.timeline import Timeline, count, total
from pulseloom.sinks.runs import JobRun
from pulseloom.sinks.tables import KeyedStore
from pulseloom.sources.tables import WORD_LINES
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay


def tokenize(lines: DataFrame) -> DataFrame:
    """Split lines into one row per token, with `seq`, `token_no` (1-based) and `word`.

    Leading spaces, consecutive spaces and empty lines produce empty tokens; trailing spaces do not.
    """
    trimmed = lines.withColumn("line", without_carriage_return("line"))
    return join_tokens(trimmed, "line", " ").select("seq", "token_no", "word")


def _count_occurrences(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def _build_word_timeline(words: DataFrame) -> Timeline:
    return Timeline.of(words, ["word"], ["seq", "token_no"])


def word_count(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `counts` table, with each `word` and its number of `occurrences`."""
    with JobRun(spark, output_dir) as run:
        run.write(
            "counts", _count_occurrences(tokenize(WORD_LINES.read(spark, input_dir)))
        )
    return run.read("counts")


def word_count_running(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per token with the word's running count in arrival order.

    The `running_counts` table has the line's `seq`, `token_no`, `word` and `running_count`.
    """
    with JobRun(spark, output_dir) as run:
        timeline = _build_word_timeline(tokenize(WORD_LINES.read(spark, input_dir)))
        run.write("running_counts", timeline.aggregate(running_count=count()).rows)
    return run.read("running_counts")


def live_running_word_count(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append one row per token with the word's running count, keeping state across batches."""
    with StreamJob(spark, output_dir, schedule) as job:
        words = tokenize(job.read(WORD_LINES, input_dir)).selectExpr(
            "*", "1L AS weight"
        )
        counts_table = job.append_table(
            "running_counts",
            "seq bigint, token_no int, word string, running_count bigint",
        )

        def process_batch(batch: MicroBatch) -> None:
            tokens = batch.settled_rows()
            counts = (
                _build_word_timeline(tokens)
                .aggregate(running_count=total("weight"))
                .rows
            )
            counts_table.append(counts.where(batch.passes("seq")), batch.id)
            word_totals = tokens.groupBy("word").agg(
                F.max("seq").alias("seq"), F.sum("weight").alias("weight")
            )
            batch.remember(lasting=word_totals.withColumn("token_no", F.lit(0)))

        run_with_carryover(
            job, words, FrontierPolicy.arrival(), process_batch, ["word"]
        )
    return counts_table.read()


def word_count_running_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_running_word_count` and return the running count per token."""
    replay = Replay(spark, input_dir, [WORD_LINES])
    return replay.through(live_running_word_count, output_dir, **options)


def live_word_count(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store: KeyedStore | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the counts of non-empty words in `store`, upserting only the counts that change."""
    with StreamJob(spark, output_dir, schedule) as job:
        counts = _count_occurrences(
            tokenize(job.read(WORD_LINES, input_dir)).where("word != ''")
        )
        store = store or job.upsert_table("counts", counts.schema, ["word"])
        job.for_each_batch("counts", counts, store.upsert, mode="update")
    return store.read()


def word_count_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_word_count` and return each non-empty word's final count."""
    replay = Replay(spark, input_dir, [WORD_LINES])
    return replay.through(live_word_count, output_dir, **options)
