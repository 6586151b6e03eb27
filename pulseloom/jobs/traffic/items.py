"""Top viewed items over a one-hour window that slides every five minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.text import format_record
from pulseloom.functions.time import HOUR, MINUTE, is_plausible_timestamp, utc_text
from pulseloom.jobs.traffic.views import filter_page_views
from pulseloom.operators.sliding import SlidingWindows
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.feeds import parse_feed
from pulseloom.sources.parsed import select_quarantined, select_valid
from pulseloom.sources.tables import USER_BEHAVIOR
from pulseloom.sources.text_files import LINE_FEED, read_lines
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay
from pulseloom.streaming.sliding import watermark_new_rows, emit_closed_spans

WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)
TOP_N = 3


def rank_items(
    views: DataFrame, top: int = TOP_N, windows: SlidingWindows = WINDOWS
) -> DataFrame:
    """Rank items by view count in each sliding window.

    Requires `item_id` and `ts` columns. Returns `window_end`, `rank`, `item_id` and `views`.
    """
    return windows.top(windows.spans(views, ["item_id"]), "item_id", "views", top)


def hot_items(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    top: int = TOP_N,
) -> DataFrame:
    """Write the most viewed items per one-hour window, sliding every five minutes.

    This feeds a "popular now" list. The `rankings` table has `window_end`, `rank`, `item_id` and
    `views`. Ties are broken by ascending `item_id`.
    """
    with JobRun(spark, output_dir) as run:
        views = run.complete_rows(
            filter_page_views(USER_BEHAVIOR.read(spark, input_dir)), "item_id", "ts"
        )
        run.write("rankings", rank_items(views, top))
    return run.read("rankings")


def rank_items_in_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    top: int = TOP_N,
    line_end: str = LINE_FEED,
) -> DataFrame:
    """Write item rankings from a directory of raw behaviour files, quarantining malformed lines.

    The files have no header, and each line is `user_id,item_id,category_id,behavior,ts`. The
    `rankings` table is the same as in `hot_items`.
    """
    with JobRun(spark, output_dir) as run:
        parsed = parse_feed(read_lines(spark, input_dir, line_end), "behavior")
        rankings = rank_items(filter_page_views(select_valid(parsed)), top)
        run.write_all(
            {
                "rankings": rankings,
                "quarantine": select_quarantined(parsed, "file_name"),
            }
        )
    return run.read("rankings")


def hot_items_report(
    spark: SparkSession, input_dir: str, *, top: int = TOP_N
) -> DataFrame:
    """Render each window's top items as text, excluding views with an implausible timestamp.

    Returns one row per window: `window_end`, `window_time` (the window end formatted in UTC),
    `top_text` (one line per item) and `report` (the full text, ready to post).
    """
    views = filter_page_views(USER_BEHAVIOR.read(spark, input_dir))
    ranked = rank_items(
        views.where(F.isnotnull("item_id") & is_plausible_timestamp("ts")), top
    )
    line = format_record("HotItemClick", "item_id", "views", F.col("window_end") * 1000)
    lines = F.sort_array(F.collect_list(F.struct("rank", line.alias("text"))))["text"]
    return (
        ranked.groupBy("window_end")
        .agg(F.array_join(lines, "\n").alias("top_text"))
        .select("window_end", utc_text("window_end").alias("window_time"), "top_text")
        .withColumn(
            "report",
            F.format_string(
                "Most viewed in the hour up to %s UTC:\n%s", "window_time", "top_text"
            ),
        )
    )


def live_hot_items(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    top: int = TOP_N,
    disorder: int = 0,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append each window's item ranking once, as soon as the window closes.

    A view counts only towards windows that are still open when it arrives. The watermark is
    evaluated per row, so the rankings do not depend on micro-batch boundaries.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        views = filter_page_views(job.read(USER_BEHAVIOR, input_dir)).where(
            all_not_null("item_id", "ts")
        )
        rankings = job.append_table(
            "rankings", "window_end bigint, rank int, item_id bigint, views bigint"
        )

        def process_batch(batch: MicroBatch) -> None:
            spans = WINDOWS.spans(
                watermark_new_rows(batch, WINDOWS), ["item_id"], "watermark"
            )
            closed_spans = emit_closed_spans(batch, WINDOWS, spans, ["item_id"])
            rankings.append(
                WINDOWS.top(closed_spans, "item_id", "views", top), batch.id
            )

        frontier_policy = FrontierPolicy.event_time(disorder)
        run_with_carryover(
            job, views.select("seq", "item_id", "ts"), frontier_policy, process_batch
        )
    return rankings.read()


def hot_items_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_hot_items` and return the item rankings per sliding window."""
    source = USER_BEHAVIOR.only("item_id", "behavior", "ts")
    replay = Replay(spark, input_dir, [source], cover_disorder=True, row_by_row=True)
    return replay.through(live_hot_items, output_dir, **options)
