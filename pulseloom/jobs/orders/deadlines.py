"""Check the payment deadline of each create event.

This is stricter than the order status check: a `pay` event must follow the create event in event
order, and a payment at exactly the timeout is late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import add_seconds
from pulseloom.jobs.orders.status import (
    CREATE,
    PAY,
    REQUIRED_COLUMNS,
    TIMEOUT,
    is_create,
)
from pulseloom.operators.patterns import match_followed_by
from pulseloom.operators.timeline import EVENT_ORDER, Timeline
from pulseloom.plans.reuse import cached
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import ORDER_LOG
from pulseloom.streaming.carryover import FrontierPolicy, MicroBatch, run_with_carryover
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay

_OUTCOME_SCHEMA = "create_seq bigint, order_id bigint, create_ts bigint, outcome string, settled_ts bigint"


def _filter_create_and_pay_events(events: DataFrame) -> DataFrame:
    return events.where(
        all_not_null("order_id", "ts") & F.col("event_type").isin(CREATE, PAY)
    )


def _with_payment(events: DataFrame, timeout: int, *payment_columns: str) -> DataFrame:
    """Return create events with their `deadline` and first on-time payment (`follower`), if any."""
    timeline = Timeline.of(
        _filter_create_and_pay_events(events), ["order_id"], EVENT_ORDER
    )
    create_events = match_followed_by(
        timeline, is_create(), ~is_create(), timeout - 1, payment_columns
    )
    return create_events.withColumns(
        {
            "create_seq": F.col("seq"),
            "create_ts": F.col("ts"),
            "deadline": add_seconds("ts", timeout),
        }
    )


def order_pay_matches(
    spark: SparkSession, input_dir: str, *, timeout: int = TIMEOUT
) -> DataFrame:
    """Match each create event to the first subsequent payment before its deadline.

    These orders can be shipped. Returns one row per matched create event with `order_id`, the
    `seq` and `ts` of both events, and the payment's `tx_id`.
    """
    create_events = _with_payment(ORDER_LOG.read(spark, input_dir), timeout, "tx_id")
    return create_events.where("follower IS NOT NULL").selectExpr(
        "order_id",
        "create_seq",
        "follower.seq AS pay_seq",
        "create_ts",
        "follower.ts AS pay_ts",
        "follower.tx_id",
    )


def order_pay_timeouts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    timeout: int = TIMEOUT,
) -> DataFrame:
    """Write the create events that have no subsequent payment before their deadline.

    These orders can be cancelled and their stock released. The `timeouts` table has `create_seq`,
    `order_id`, `create_ts` and `deadline`. All deadlines are treated as expired.
    """
    with JobRun(spark, output_dir) as run:
        events = run.complete_rows(ORDER_LOG.read(spark, input_dir), "order_id", "ts")
        unpaid = _with_payment(events, timeout).where("follower IS NULL")
        run.write(
            "timeouts", unpaid.select("create_seq", "order_id", "create_ts", "deadline")
        )
    return run.read("timeouts")


def live_payment_deadlines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    timeout: int = TIMEOUT,
    disorder: int = 0,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Emit each create event as matched, or as timed out once the watermark reaches its deadline.

    Timeouts are written to a separate table. Only pending create events are kept in state.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        events = (
            job.read(ORDER_LOG, input_dir)
            .where(all_not_null("order_id", "ts"))
            .drop("tx_id")
        )
        matches = job.append_table("matches", _OUTCOME_SCHEMA)
        timeouts = job.append_table("timeouts", _OUTCOME_SCHEMA)

        def process_batch(batch: MicroBatch) -> None:
            is_paid = F.isnotnull("follower")
            is_expired = batch.has_reached("deadline")
            outcome_columns = {
                "outcome": F.when(is_paid, "matched").otherwise("timeout"),
                "settled_ts": F.coalesce("follower.ts", "deadline"),
            }
            create_events = _with_payment(batch.settled_rows(), timeout).withColumns(
                outcome_columns
            )
            with cached(create_events):
                matches.append(create_events.where(is_paid), batch.id)
                timeouts.append(create_events.where(~is_paid & is_expired), batch.id)
                batch.remember(pending=create_events.where(~is_paid & ~is_expired))

        run_with_carryover(
            job, events, FrontierPolicy.event_time(disorder), process_batch
        )
    return matches.read().unionByName(timeouts.read())


def order_timeouts_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the log through `live_payment_deadlines` and return each create event's outcome."""
    replay = Replay(
        spark, input_dir, [ORDER_LOG.only(*REQUIRED_COLUMNS)], cover_disorder=True
    )
    return replay.through(live_payment_deadlines, output_dir, **options)
