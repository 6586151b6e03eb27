"""Top requested URLs from raw web server access logs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.time import DAY, MINUTE, window_start
from pulseloom.operators.sliding import SlidingWindows
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.access_log import parse_requests
from pulseloom.sources.parsed import select_quarantined, select_valid
from pulseloom.sources.tables import ACCESS_LOG
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay
from pulseloom.streaming.sliding import emit_closed_spans

WINDOWS = SlidingWindows(size=10 * MINUTE, slide=5)
TOP_N = 3


def hot_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    top: int = TOP_N,
) -> DataFrame:
    """Write the most requested URLs per ten-minute window, sliding every five seconds.

    A sudden change in the top URL reveals a traffic spike or an attack within seconds. All HTTP
    methods are counted, and URLs include the query string. The `rankings` table has `window_end`,
    `rank`, `url` and `requests`. Malformed lines go to `quarantine`.
    """
    with JobRun(spark, output_dir) as run:
        parsed = parse_requests(ACCESS_LOG.read(spark, input_dir))
        rankings = WINDOWS.top(
            WINDOWS.spans(select_valid(parsed), ["url"]), "url", "requests", top
        )
        run.write_all(
            {"rankings": rankings, "quarantine": select_quarantined(parsed, "seq")}
        )
    return run.read("rankings")


def live_hot_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    top: int = TOP_N,
    disorder: int = MINUTE,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append each window's URL ranking once, when the window closes.

    A request counts only towards windows that are still open when it arrives. The watermark is
    evaluated per row, so the rankings do not depend on micro-batch boundaries.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        parsed = parse_requests(job.read(ACCESS_LOG, input_dir))
        job.append_files("quarantine", select_quarantined(parsed, "seq"))
        rankings = job.append_table(
            "rankings", "window_end bigint, rank int, url string, requests bigint"
        )

        def process_batch(batch: MicroBatch) -> None:
            spans = WINDOWS.spans(batch.watermarked_rows, ["url"], "watermark")
            closed_spans = emit_closed_spans(batch, WINDOWS, spans, ["url"])
            rankings.append(WINDOWS.top(closed_spans, "url", "requests", top), batch.id)

        frontier_policy = FrontierPolicy.event_time(disorder, horizon=math.inf)
        run_with_carryover(
            job,
            select_valid(parsed).select("seq", "ts", "url"),
            frontier_policy,
            process_batch,
        )
    return rankings.read()


def hot_pages_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_hot_pages` and return the URL rankings it emits."""
    replay = Replay(spark, input_dir, [ACCESS_LOG])
    return replay.through(live_hot_pages, output_dir, **options)


def frequent_pages_approx(
    spark: SparkSession, input_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the URLs that receive at least `share` of a day's requests, using bounded memory.

    A mergeable frequent-items sketch with m counters has an error of at most 3.5 / m of the request
    count. With 40 / `share` counters, that is below 0.1 * `share`. A threshold of 0.75 * `share`
    therefore has no false negatives and reports no URL below 0.5 * `share`.
    """
    num_counters = int(40 / share)
    threshold = 0.75 * share
    requests = select_valid(parse_requests(ACCESS_LOG.read(spark, input_dir)))
    daily_top_k = requests.groupBy(window_start("ts", DAY).alias("day_start")).agg(
        F.count("*").alias("day_requests"),
        F.expr(f"approx_top_k(url, {int(2 / share)}, {num_counters})").alias(
            "frequent"
        ),
    )
    url_counts = daily_top_k.select(
        "day_start", F.inline("frequent").alias("url", "requests"), "day_requests"
    )
    return url_counts.where(F.col("requests") >= threshold * F.col("day_requests"))
