"""Daily click cap: count only a user's first clicks on an ad, and alert when the cap is exceeded.

Clicks are numbered in arrival order within the UTC day of their event time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import DAY, HOUR, MINUTE, add_seconds, window_end
from pulseloom.operators.ranking import first_per_group
from pulseloom.operators.sliding import SlidingWindows
from pulseloom.operators.timeline import ARRIVAL_ORDER, Frame, Timeline, count
from pulseloom.plans.reuse import cached
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import AD_CLICK_LOG
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay
from pulseloom.streaming.sliding import watermark_new_rows, emit_closed_spans

DAILY_CAP = 100
HOURLY_SLIDING_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)

USER_AD_KEY = ("user_id", "ad_id")
REQUIRED_COLUMNS = (*USER_AD_KEY, "ts")
_USER_AD_DAY_KEY = (*USER_AD_KEY, "day_end")


def filter_clicks_within_cap(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Keep clicks within the cap and add `click_no` and `day_end`, pruning bursts pre-shuffle."""
    return first_per_group(
        _with_day_end(clicks), _USER_AD_DAY_KEY, ARRIVAL_ORDER, cap, "click_no"
    )


def _with_day_end(clicks: DataFrame) -> DataFrame:
    return clicks.where(all_not_null(*REQUIRED_COLUMNS)).withColumn(
        "day_end", window_end("ts", DAY)
    )


def _build_cap_alerts(numbered: DataFrame, cap: int, *extra_cols: str) -> DataFrame:
    """Build one alert per user, ad and day from the first click over the cap."""
    message = f"User %d clicked ad %d more than {cap} times in one day"
    return numbered.where(F.col("click_no") == cap + 1).select(
        *USER_AD_KEY,
        F.col("day_end").alias("blocked_until"),
        F.col("seq").alias("alert_seq"),
        F.col("ts").alias("alert_ts"),
        *extra_cols,
        F.format_string(message, *USER_AD_KEY).alias("message"),
    )


def ad_click_cap(
    spark: SparkSession, input_dir: str, *, cap: int = DAILY_CAP
) -> DataFrame:
    """Return the click log filtered to clicks within the daily cap.

    Use this log for billing and ranking. The clicks are unchanged, and `click_no` is their row
    number per user, ad and day.
    """
    return filter_clicks_within_cap(AD_CLICK_LOG.read(spark, input_dir), cap).drop(
        "day_end"
    )


def ad_click_blacklist(
    spark: SparkSession, input_dir: str, *, cap: int = DAILY_CAP
) -> DataFrame:
    """Return one blacklist entry for each user, ad and day on which the cap was exceeded.

    `alert_seq` and `alert_ts` come from the first click over the cap, `dropped_clicks` counts all
    such clicks, and `blocked_until` is the next UTC midnight.
    """
    clicks = _with_day_end(AD_CLICK_LOG.read(spark, input_dir))
    timeline = Timeline.of(clicks, _USER_AD_DAY_KEY, ARRIVAL_ORDER)
    numbered = timeline.aggregate(click_no=count(), clicks=count(Frame.ALL)).rows
    with_dropped_count = numbered.withColumn("dropped_clicks", F.col("clicks") - cap)
    return _build_cap_alerts(with_dropped_count, cap, "dropped_clicks")


def ad_click_capped_sliding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cap: int = DAILY_CAP,
) -> DataFrame:
    """Apply the cap, write the blacklist, and count accepted clicks in one-hour sliding windows.

    The cap stops click spam from inflating the counts. The `window_counts` table has `user_id`,
    `ad_id`, `window_end` and `clicks`; `blacklist` has one alert per user, ad and day over the cap.
    """
    with JobRun(spark, output_dir) as run:
        clicks = run.complete_rows(
            AD_CLICK_LOG.read(spark, input_dir), *REQUIRED_COLUMNS
        )
        with cached(
            filter_clicks_within_cap(clicks.select("seq", *REQUIRED_COLUMNS), cap + 1)
        ) as numbered:
            run.write("blacklist", _build_cap_alerts(numbered, cap))
            spans = HOURLY_SLIDING_WINDOWS.spans(
                numbered.where(F.col("click_no") <= cap), USER_AD_KEY
            )
            run.write(
                "window_counts",
                HOURLY_SLIDING_WINDOWS.counts(spans, USER_AD_KEY, "clicks"),
            )
    return run.read("window_counts")


def live_click_guard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cap: int = DAILY_CAP,
    disorder: int = 0,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Cap streaming clicks, alert immediately, and append counts as one-hour sliding windows close.

    A click counts toward the cap until the last window of its day closes, and is added only to
    windows that are still open. Once that last window closes, the day's state is evicted.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        clicks = job.read(AD_CLICK_LOG, input_dir).where(
            all_not_null(*REQUIRED_COLUMNS)
        )
        blacklist = job.append_table(
            "blacklist",
            "user_id bigint, ad_id bigint, blocked_until bigint, alert_seq bigint, "
            "alert_ts bigint, message string",
        )
        counts = job.append_table(
            "window_counts",
            "user_id bigint, ad_id bigint, window_end bigint, clicks bigint",
        )

        def process_batch(batch: MicroBatch) -> None:
            new_clicks = filter_clicks_within_cap(
                watermark_new_rows(batch, HOURLY_SLIDING_WINDOWS), cap + 1
            )
            day_expiry = add_seconds(
                "day_end", HOURLY_SLIDING_WINDOWS.size - HOURLY_SLIDING_WINDOWS.slide
            )
            on_time = new_clicks.where(
                F.isnull("watermark") | (F.col("watermark") < day_expiry)
            )
            state = batch.carried(
                "tallies", on_time.select(*_USER_AD_DAY_KEY, "click_no")
            )
            prev_counts = state.withColumnRenamed("click_no", "earlier")
            numbered = on_time.join(
                prev_counts, list(_USER_AD_DAY_KEY), "left"
            ).withColumn("click_no", F.col("click_no") + F.zeroifnull("earlier"))
            with cached(numbered):
                blacklist.append(_build_cap_alerts(numbered, cap), batch.id)
                accepted = numbered.where(F.col("click_no") <= cap)
                spans = HOURLY_SLIDING_WINDOWS.spans(accepted, USER_AD_KEY, "watermark")
                closed_spans = emit_closed_spans(
                    batch, HOURLY_SLIDING_WINDOWS, spans, USER_AD_KEY
                )
                counts.append(
                    HOURLY_SLIDING_WINDOWS.counts(closed_spans, USER_AD_KEY, "clicks"),
                    batch.id,
                )
                merged_state = state.unionByName(numbered.select(*state.columns))
                unexpired = merged_state.where(~batch.has_reached(day_expiry))
                new_state = unexpired.groupBy(*_USER_AD_DAY_KEY).agg(
                    F.max("click_no").alias("click_no")
                )
                batch.carry("tallies", new_state)

        run_with_carryover(
            job,
            clicks.select("seq", *REQUIRED_COLUMNS),
            FrontierPolicy.event_time(disorder),
            process_batch,
        )
    return counts.read()


def ad_click_guard_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_click_guard` and return capped counts per sliding window."""
    log = AD_CLICK_LOG.only(*REQUIRED_COLUMNS)
    replay = Replay(spark, input_dir, [log], cover_disorder=True, row_by_row=True)
    return replay.through(live_click_guard, output_dir, **options)
