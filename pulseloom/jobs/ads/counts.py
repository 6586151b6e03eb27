"""Click counts per user, ad and province."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulseloom.functions import all_not_null
from pulseloom.functions.time import MINUTE
from pulseloom.jobs.ads.cap import (
    USER_AD_KEY,
    DAILY_CAP,
    HOURLY_SLIDING_WINDOWS,
    filter_clicks_within_cap,
)
from pulseloom.operators.custom import MergeableAggregate, aggregate_windows
from pulseloom.operators.sliding import SlidingWindows
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import AD_CLICK_LOG
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay
from pulseloom.streaming.sliding import watermark_new_rows, emit_closed_spans

CLICK_COUNT = MergeableAggregate(
    start=lambda: 0,
    add=lambda acc, batch: acc + batch.num_rows,
    merge=operator.add,
    result=lambda acc: (acc,),
    schema="clicks bigint",
)


def ad_click_sliding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keys: Sequence[str] = USER_AD_KEY,
    size: int = 10 * MINUTE,
    slide: int = 5,
) -> DataFrame:
    """Write click counts per user and ad over ten-minute windows that slide every five seconds.

    No cap is applied, so click spam is visible as it builds up. The `window_counts` table has the
    `keys` columns, `window_end` and `clicks`.
    """
    windows = SlidingWindows(size, slide)
    with JobRun(spark, output_dir) as run:
        clicks = run.complete_rows(AD_CLICK_LOG.read(spark, input_dir), *keys, "ts")
        run.write(
            "window_counts", windows.counts(windows.spans(clicks, keys), keys, "clicks")
        )
    return run.read("window_counts")


def live_click_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keys: Sequence[str] = USER_AD_KEY,
    size: int = 10 * MINUTE,
    slide: int = 5,
    disorder: int = 0,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append click counts per user and ad as each sliding window closes.

    A click is counted only in windows that are still open when it arrives.
    """
    windows = SlidingWindows(size, slide)
    with StreamJob(spark, output_dir, schedule) as job:
        clicks = job.read(AD_CLICK_LOG, input_dir).where(all_not_null(*keys, "ts"))
        schema_template = clicks.selectExpr(*keys, "0L AS window_end", "0L AS clicks")
        counts = job.append_table("window_counts", schema_template.schema)

        def process_batch(batch: MicroBatch) -> None:
            spans = windows.spans(watermark_new_rows(batch, windows), keys, "watermark")
            closed_spans = emit_closed_spans(batch, windows, spans, keys)
            counts.append(windows.counts(closed_spans, keys, "clicks"), batch.id)

        frontier_policy = FrontierPolicy.event_time(disorder)
        run_with_carryover(
            job, clicks.select("seq", *keys, "ts"), frontier_policy, process_batch
        )
    return counts.read()


def ad_click_sliding_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_click_counts` and return counts per user, ad and window."""
    log = AD_CLICK_LOG.only(*options.get("keys", USER_AD_KEY), "ts")
    replay = Replay(spark, input_dir, [log], cover_disorder=True, row_by_row=True)
    return replay.through(live_click_counts, output_dir, **options)


def province_ad_aggregate(
    spark: SparkSession,
    input_dir: str,
    *,
    aggregate: MergeableAggregate = CLICK_COUNT,
    keys: Sequence[str] = ("province", "ad_id"),
    size: int = 10 * MINUTE,
) -> DataFrame:
    """Run `aggregate` over keyed tumbling windows; by default, count clicks per province and ad.

    Use this for metrics that Spark's built-in aggregates cannot express. Returns one row per group
    with the `keys` columns, `window_end` and the aggregate's output columns.
    """
    clicks = AD_CLICK_LOG.read(spark, input_dir).where(all_not_null(*keys, "ts"))
    return aggregate_windows(clicks, keys, size, aggregate)


def province_top_ads(
    spark: SparkSession, input_dir: str, *, cap: int = DAILY_CAP, top: int = 3
) -> DataFrame:
    """Rank each province's ads by capped click count over one-hour sliding windows.

    The cap is applied first, so click spam cannot inflate an ad's rank. Windows slide every five
    minutes, and the result has `province`, `window_end`, `rank`, `ad_id` and `clicks`.
    """
    accepted = filter_clicks_within_cap(AD_CLICK_LOG.read(spark, input_dir), cap).where(
        "province IS NOT NULL"
    )
    spans = HOURLY_SLIDING_WINDOWS.spans(accepted, ["province", "ad_id"])
    return HOURLY_SLIDING_WINDOWS.top(
        spans, "ad_id", "clicks", top, groups=["province"]
    )
