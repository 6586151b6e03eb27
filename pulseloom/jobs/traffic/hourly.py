"""Hourly page views and unique visitors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import (
    DAY,
    HOUR,
    seconds_between,
    window_end,
    window_start,
)
from pulseloom.jobs.traffic.views import filter_page_views
from pulseloom.operators.lateness import with_row_watermark
from pulseloom.plans.reuse import cached
from pulseloom.sinks.runs import JobRun
from pulseloom.sinks.tables import BATCH_COLUMN
from pulseloom.sources.feeds import parse_feed
from pulseloom.sources.parsed import select_quarantined, select_valid
from pulseloom.sources.tables import USER_BEHAVIOR
from pulseloom.sources.text_files import LINE_FEED, stream_lines
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay
from pulseloom.streaming.watermark import WATERMARK_COLUMN, with_watermark

# 2**15 registers: at most 32 KiB per hour, and a standard error of 0.6%.
SKETCH_BITS = 15

MAX_BROADCAST_HOURS = 100_000


def _hour_end() -> Column:
    return window_end("ts", HOUR).alias("window_end")


def page_views_hourly(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count page views per hour.

    This is the shop's basic load metric. Writes the `hourly_views` table with `window_end` and
    `views` for every hour with at least one view.
    """
    with JobRun(spark, output_dir) as run:
        views = run.complete_rows(
            filter_page_views(USER_BEHAVIOR.read(spark, input_dir)), "ts"
        )
        run.write(
            "hourly_views", views.groupBy(_hour_end()).agg(F.count("*").alias("views"))
        )
    return run.read("hourly_views")


def unique_visitors_hourly(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact number of distinct users who viewed a page in each hour.

    Unlike page views, this metric is not inflated by a crawler. Writes the `hourly_visitors` table
    with `window_end` and `visitors`. Spark first shuffles by hour and user, so no single task holds
    all of an hour's users.
    """
    with JobRun(spark, output_dir) as run:
        views = run.complete_rows(
            filter_page_views(USER_BEHAVIOR.read(spark, input_dir)), "user_id", "ts"
        )
        visitors = views.groupBy(_hour_end()).agg(
            F.count_distinct("user_id").alias("visitors")
        )
        run.write("hourly_visitors", visitors)
    return run.read("hourly_visitors")


def unique_visitors_approx(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate unique visitors per hour, per day and overall from hourly HyperLogLog sketches.

    Distinct counts are not additive across hours, but the compact sketches in `hourly_sketches`
    can be merged without rereading the log. Returns `grain`, `period_start`, exact `views` and
    estimated `visitors`.
    """
    with JobRun(spark, output_dir) as run:
        views = filter_page_views(USER_BEHAVIOR.read(spark, input_dir)).where(
            all_not_null("user_id", "ts")
        )
        sketches = views.groupBy(window_start("ts", HOUR).alias("hour_start")).agg(
            F.count("*").alias("views"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
        run.write("hourly_sketches", sketches)
    return estimate_visitors_from_sketches(run.read("hourly_sketches"))


def estimate_visitors_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge hourly HyperLogLog sketches, counting each user once per period."""
    period_starts = {
        "hour": F.col("hour_start"),
        "day": window_start("hour_start", DAY),
        "all": F.lit(0),
    }
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), start.cast("bigint").alias("period_start")
        )
        for grain, start in period_starts.items()
    ]
    visitors = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return (
        sketches.select(F.inline(F.array(*periods)), "views", "users")
        .groupBy("grain", "period_start")
        .agg(F.sum("views").alias("views"), visitors.alias("visitors"))
    )


def live_hourly_traffic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    disorder: int = 0,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append each hour's page view count and exact visitor count once its window closes.

    The state is one count per user and open window, so no single task holds all of an hour's users.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        views = filter_page_views(job.read(USER_BEHAVIOR, input_dir)).where(
            "ts IS NOT NULL"
        )
        watermarked = with_watermark(
            views.select("user_id", "ts"), disorder, end_signal=job.end_signal()
        )
        user_counts = watermarked.groupBy(
            F.window(WATERMARK_COLUMN, "1 hour"), _hour_end(), "user_id"
        ).count()
        hourly_traffic = (
            user_counts.groupBy("window", "window_end")
            .agg(F.sum("count").alias("views"), F.count("user_id").alias("visitors"))
            .drop("window")
        )
        job.append_files("hourly_traffic", hourly_traffic)
    return job.read_files("hourly_traffic", hourly_traffic.schema)


def traffic_hourly_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_hourly_traffic` to get hourly views and exact visitor counts."""
    behavior_log = USER_BEHAVIOR.only("user_id", "behavior", "ts")
    replay = Replay(spark, input_dir, [behavior_log], cover_disorder=True)
    return replay.through(live_hourly_traffic, output_dir, **options)


def merge_traffic_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    line_end: str = LINE_FEED,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally load behaviour files and upsert hourly views and exact visitor counts.

    Each run persists view counts per user and hour, then recomputes only the hours affected by the
    new files, however late they arrive. Files are tracked by path and loaded once.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        lines = stream_lines(spark, input_dir, schedule.max_files, line_end)
        parsed = parse_feed(lines, "behavior")
        quarantine = job.append_table(
            "quarantine", select_quarantined(parsed, "file_name").schema
        )
        visits = job.append_table(
            "visits", "window_end bigint, user_id bigint, views bigint"
        )
        traffic = job.upsert_table(
            "hourly_traffic",
            "window_end bigint, views bigint, visitors bigint",
            ["window_end"],
        )

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                quarantine.append(select_quarantined(batch_df, "file_name"), batch_id)
                grouped_views = filter_page_views(select_valid(batch_df)).groupBy(
                    _hour_end(), "user_id"
                )
                visits.append(grouped_views.agg(F.count("*").alias("views")), batch_id)
            traffic.upsert(
                _recompute_affected_hours(visits.read_batches(), batch_id), batch_id
            )

        job.for_each_batch("merge", parsed, merge_batch)
    return traffic.read()


def _recompute_affected_hours(visits: DataFrame, batch_id: int) -> DataFrame:
    batch_hours = visits.where(F.col(BATCH_COLUMN) == batch_id).select("window_end")
    min_end, max_end = batch_hours.agg(F.min("window_end"), F.max("window_end")).first()
    # The range filter lets the scan skip files from other days using their min/max statistics.
    visits_in_range = visits.where(F.col("window_end").between(min_end, max_end))
    affected_hours = batch_hours.distinct()
    if min_end is not None and max_end - min_end <= MAX_BROADCAST_HOURS * HOUR:
        affected_hours = F.broadcast(affected_hours)
    return (
        visits_in_range.join(affected_hours, "window_end", "semi")
        .groupBy("window_end")
        .agg(
            F.sum("views").alias("views"), F.count_distinct("user_id").alias("visitors")
        )
    )


def behavior_order_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return out-of-order events, flagging those whose hourly window had already closed.

    An hourly job with no watermark delay would drop the rows where `hour_closed` is true.
    """
    events = (
        USER_BEHAVIOR.read(spark, input_dir).select("seq", "ts").where("ts IS NOT NULL")
    )
    watermarked = with_row_watermark(events, disorder=0).withColumnRenamed(
        "watermark", "high_ts"
    )
    return watermarked.where("ts < high_ts").select(
        "*",
        seconds_between("ts", "high_ts").alias("seconds_behind"),
        (window_end("ts", HOUR) <= F.col("high_ts")).alias("hour_closed"),
    )
