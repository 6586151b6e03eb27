"""Three alert rules for rapid login failures, evaluated per user in event order.

* *Pairs* are non-overlapping pairs of failures, so no failure is reported twice.
* *Bursts* are all sequences of two or three failures, ignoring other events in between.
* *Consecutive* failures have no other attempt between them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import add_seconds
from pulseloom.operators.lateness import with_row_watermark
from pulseloom.operators.patterns import (
    match_consecutive,
    match_bursts,
    match_disjoint_pairs,
)
from pulseloom.operators.timeline import EVENT_ORDER, Timeline
from pulseloom.plans.segments import Sample, shared_sample
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import LOGIN_LOG
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay

# Maximum seconds between the first and last failure of an alert.
MAX_SPAN = 2
BURST_LENGTHS = (2, 3)
WATERMARK_DELAY = 5

_LOGIN_ATTEMPTS = LOGIN_LOG.only("user_id", "event_type", "ts")
_PAIR_COLUMN_RENAMES = {"last_seq": "second_seq", "last_ts": "second_ts"}


def is_failure() -> Column:
    return F.col("event_type") == "fail"


def build_user_timeline(logins: DataFrame, sample: Sample | None = None) -> Timeline:
    return Timeline.of(logins, ["user_id"], EVENT_ORDER, sample=sample)


def login_fail_pairs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_span: int = MAX_SPAN,
) -> DataFrame:
    """Alert on non-overlapping pairs of a user's failures at most `max_span` seconds apart.

    Retries this fast suggest automation. The `alerts` table has `user_id` and the `seq` and `ts`
    of both failures. Failures at 0, 10 and 11 seconds produce no alert, because the last two
    belong to different pairs.
    """
    with JobRun(spark, output_dir) as run:
        failures = LOGIN_LOG.read(spark, input_dir).where(is_failure())
        pairs = match_disjoint_pairs(
            build_user_timeline(run.complete_rows(failures, "user_id", "ts")), max_span
        )
        run.write("alerts", pairs.withColumnsRenamed(_PAIR_COLUMN_RENAMES))
    return run.read("alerts")


def login_fail_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_span: int = MAX_SPAN,
) -> DataFrame:
    """Find every sequence of two or three failures by one user within `max_span` seconds.

    Unlike pairs, bursts may overlap, so none is missed. The `matches` table has `user_id`, the
    number of `failures`, and the `seq` and `ts` of the first and last failure.
    """
    with JobRun(spark, output_dir) as run:
        failures = LOGIN_LOG.read(spark, input_dir).where(is_failure())
        timeline = build_user_timeline(run.complete_rows(failures, "user_id", "ts"))
        matches = match_bursts(timeline, BURST_LENGTHS, max_span)
        run.write("matches", matches.withColumnRenamed("length", "failures"))
    return run.read("matches")


def login_fail_consecutive(
    spark: SparkSession, input_dir: str, *, max_span: int = MAX_SPAN
) -> DataFrame:
    """Find pairs of consecutive failures by one user within `max_span` seconds.

    This is the strictest rule: any attempt in between, such as a success, prevents a match.
    Returns one row per match with `user_id` and the `seq` and `ts` of both failures.
    """
    logins = LOGIN_LOG.read(spark, input_dir).where(all_not_null("user_id", "ts"))
    return match_consecutive(
        build_user_timeline(logins), is_failure(), max_span
    ).withColumnsRenamed(_PAIR_COLUMN_RENAMES)


def login_watermarks(
    spark: SparkSession, input_dir: str, *, disorder: int = WATERMARK_DELAY
) -> DataFrame:
    """Compute the watermark at each login with a `disorder`-second delay and flag late events.

    Returns one row per login with `seq`, `ts`, the `watermark` on arrival, and `is_late`, which is
    true when `ts` is at or before the watermark.
    """
    logins = (
        LOGIN_LOG.read(spark, input_dir).select("seq", "ts").where("ts IS NOT NULL")
    )
    is_late = (F.col("ts") <= F.col("watermark")).eqNullSafe(True)
    return with_row_watermark(logins, disorder).withColumn("is_late", is_late)


def detect_all_alerts(logins: DataFrame, max_span: int = MAX_SPAN) -> DataFrame:
    """Return the union of all rule matches, tagged with `rule_name`."""
    with shared_sample(logins) as sample:
        attempts = build_user_timeline(logins, sample)
        failures = build_user_timeline(
            logins.where(is_failure()), sample.where(is_failure())
        )
    pairs = match_disjoint_pairs(failures, max_span).withColumn(
        "rule_name", F.lit("pair")
    )
    bursts = match_bursts(failures, BURST_LENGTHS, max_span)
    bursts = bursts.withColumn("rule_name", F.format_string("burst%d", "length")).drop(
        "length"
    )
    consecutive = match_consecutive(attempts, is_failure(), max_span)
    return pairs.unionByName(bursts).unionByName(
        consecutive.withColumn("rule_name", F.lit("consecutive"))
    )


def live_login_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_span: int = MAX_SPAN,
    disorder: int = WATERMARK_DELAY,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append alerts for all three rules, buffering logins until their event order is final."""
    with StreamJob(spark, output_dir, schedule) as job:
        stream = job.read(_LOGIN_ATTEMPTS, input_dir).where(
            all_not_null("user_id", "ts")
        )
        alerts = job.append_table(
            "alerts",
            "rule_name string, user_id bigint, first_seq bigint, last_seq bigint, "
            "first_ts bigint, last_ts bigint",
        )

        def process_batch(batch: MicroBatch) -> None:
            logins = batch.settled_rows()
            alerts.append(
                detect_all_alerts(logins, max_span).where(batch.passes("last_ts")),
                batch.id,
            )
            is_expired = batch.has_passed(add_seconds("ts", max_span))
            unpaired_failures = _get_unpaired_failures(
                logins.where(is_expired & is_failure())
            )
            batch.remember(pending=logins.where(~is_expired), lasting=unpaired_failures)

        run_with_carryover(
            job, stream, FrontierPolicy.event_time(disorder), process_batch, ["user_id"]
        )
    return alerts.read()


def _get_unpaired_failures(failures: DataFrame) -> DataFrame:
    """Return each user's latest failure if their count is odd, to keep later pairs aligned."""
    failure_stats = failures.groupBy("user_id").agg(
        F.count("*").alias("failures"),
        F.max(F.struct("ts", "seq", "event_type")).alias("last"),
    )
    return failure_stats.where("failures % 2 = 1").select("user_id", "last.*")


def login_alerts_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the login log through `live_login_alerts` and return the alerts for all rules."""
    replay = Replay(spark, input_dir, [_LOGIN_ATTEMPTS], cover_disorder=True)
    return replay.through(live_login_alerts, output_dir, **options)
