"""Classify orders by whether they were paid on time.

Status is based on an order's earliest create event and earliest payment, regardless of arrival
order. Any non-create event counts as a payment, and a payment at exactly the timeout is on time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import HOUR, MINUTE, seconds_between, window_end
from pulseloom.plans.reuse import cached
from pulseloom.sinks.runs import JobRun
from pulseloom.sinks.tables import KeyedStore
from pulseloom.sources.tables import ORDER_LOG
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay

CREATE, PAY = "create", "pay"
TIMEOUT = 15 * MINUTE
REQUIRED_COLUMNS = ("order_id", "event_type", "ts")

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def is_create() -> Column:
    return F.col("event_type") == CREATE


def classify_orders(
    events: DataFrame, timeout: int = TIMEOUT, *extra_aggs: Column
) -> DataFrame:
    """Return one row per order with `create_ts`, `pay_ts`, any `extra_aggs`, and `status`.

    Supports batch DataFrames and streaming DataFrames in update mode.
    """
    orders = events.groupBy("order_id").agg(
        F.min(F.when(is_create(), F.col("ts"))).alias("create_ts"),
        F.min(F.when(~is_create(), F.col("ts"))).alias("pay_ts"),
        *extra_aggs,
    )
    status = (
        F.when(F.isnull("pay_ts"), "unpaid")
        .when(F.isnull("create_ts"), "pay_without_create")
        .when(seconds_between("create_ts", "pay_ts") <= timeout, "paid")
        .otherwise("paid_late")
    )
    return orders.withColumn("status", status)


def order_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    timeout: int = TIMEOUT,
) -> DataFrame:
    """Classify each order and write those paid on time to a separate table from the rest.

    Returns one row per order with `create_ts`, `pay_ts` and `status`. The `paid` table has orders
    with that status, and `timeouts` has those that need attention: `paid_late`, `unpaid` and
    `pay_without_create`.
    """
    with JobRun(spark, output_dir) as run:
        events = run.complete_rows(ORDER_LOG.read(spark, input_dir), *REQUIRED_COLUMNS)
        with cached(classify_orders(events, timeout)) as orders:
            run.write("paid", orders.where("status = 'paid'"))
            run.write("timeouts", orders.where("status != 'paid'"))
    return run.read("paid").unionByName(run.read("timeouts"))


def live_order_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    timeout: int = TIMEOUT,
    store: KeyedStore | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each order's latest status into `store`.

    Payments can arrive arbitrarily late, so each order's two timestamps stay in the state store.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        events = job.read(ORDER_LOG, input_dir).where(all_not_null(*REQUIRED_COLUMNS))
        orders = classify_orders(events, timeout)
        store = store or job.upsert_table("order_status", orders.schema, ["order_id"])
        job.for_each_batch("order_status", orders, store.upsert, mode="update")
    return store.read()


def order_status_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the order log through `live_order_status` and return each order's final status."""
    replay = Replay(spark, input_dir, [ORDER_LOG.only(*REQUIRED_COLUMNS)])
    return replay.through(live_order_status, output_dir, **options)


def pay_delay_percentiles(
    spark: SparkSession, input_dir: str, *, relative_error: float = 0.0005
) -> DataFrame:
    """Compute approximate payment delay percentiles per creation hour, to help tune the timeout.

    Each estimate is an observed delay whose rank error is at most `relative_error` times the
    hour's paid order count.
    """
    orders = classify_orders(
        ORDER_LOG.read(spark, input_dir).where(all_not_null(*REQUIRED_COLUMNS))
    )
    delay = seconds_between("create_ts", "pay_ts")
    percentiles = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), int(1 / relative_error)
    )
    return (
        orders.where(all_not_null("create_ts", "pay_ts"))
        .groupBy(window_end("create_ts", HOUR).alias("window_end"))
        .agg(
            F.count("*").alias("paid_orders"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )
