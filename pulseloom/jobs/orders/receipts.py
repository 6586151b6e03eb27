"""Join order events to provider receipts on transaction ID, within a time tolerance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null
from pulseloom.functions.time import HOUR, MINUTE, window_end
from pulseloom.jobs.orders.status import (
    PAY,
    REQUIRED_COLUMNS,
    TIMEOUT,
    classify_orders,
    is_create,
)
from pulseloom.operators.intervals import count_interval_matches, interval_join
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.tables import ORDER_LOG, RECEIPT_LOG
from pulseloom.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from pulseloom.streaming.replay import Replay
from pulseloom.streaming.watermark import WATERMARK_COLUMN, with_watermark

# Maximum seconds between a payment and its receipt, in either direction.
TOLERANCE = 5 * MINUTE
NUM_SALTS = 4


def _has_transaction_id() -> Column:
    """Check that `tx_id` is non-empty.

    Half of all order events have an empty ID, so they must be excluded from shuffles on this key
    to avoid skew.
    """
    return F.col("tx_id") != ""


def match_receipts(
    orders: DataFrame,
    receipts: DataFrame,
    tolerance: int = TOLERANCE,
    extra_condition: Column | None = None,
    salts: int = 1,
) -> DataFrame:
    """Interval-join order events to receipts on `tx_id`. Supports batch and streaming inputs."""
    pairs = interval_join(
        orders.withColumnsRenamed({"seq": "order_seq", "ts": "order_ts"}),
        receipts.withColumnsRenamed({"seq": "receipt_seq", "ts": "receipt_ts"}),
        keys=["tx_id"],
        times=("order_ts", "receipt_ts"),
        bounds=(-tolerance, tolerance),
        extra_condition=extra_condition,
        salts=salts,
    )
    order_columns = ["tx_id", "order_id", "event_type", "order_ts"]
    return pairs.select(
        "order_seq", "receipt_seq", *order_columns, "pay_channel", "receipt_ts"
    )


def payment_receipt_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """Write the matching pairs of order events and receipts.

    A match confirms that the payment was received. The `matches` table has columns from both
    records. Duplicate input records produce duplicate pairs.
    """
    with JobRun(spark, output_dir) as run:
        orders, receipts = (
            run.complete_rows(
                log.read(spark, input_dir),
                "ts",
                _has_transaction_id(),
                figure=f"ignored_{log.name}",
            )
            for log in (ORDER_LOG, RECEIPT_LOG)
        )
        run.write("matches", match_receipts(orders, receipts, tolerance))
    return run.read("matches")


def live_receipt_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: int = TOLERANCE,
    disorder: int = 0,
    salts: int = NUM_SALTS,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Join the order and receipt streams, appending each match as soon as both records arrive.

    Salting spreads a hot transaction ID across up to `salts` tasks, at the cost of replicating
    each receipt `salts` times. `salts` must not change between runs that share an output directory.
    """
    with StreamJob(spark, output_dir, schedule) as job:
        is_valid = F.isnotnull("ts") & _has_transaction_id()
        orders, receipts = (
            with_watermark(job.read(log, input_dir).where(is_valid), disorder)
            for log in (ORDER_LOG, RECEIPT_LOG)
        )
        # Repeat the time bounds on the watermark columns so Spark can evict expired join state.
        max_gap = F.expr(f"INTERVAL {tolerance} SECONDS")
        within_tolerance = F.col("receipt_clock").between(
            F.col(WATERMARK_COLUMN) - max_gap, F.col(WATERMARK_COLUMN) + max_gap
        )
        receipts = receipts.withColumnRenamed(WATERMARK_COLUMN, "receipt_clock")
        pairs = match_receipts(
            orders, receipts, tolerance, within_tolerance, salts
        ).drop("event_type")
        job.append_files("matches", pairs)
    return job.read_files("matches", pairs.schema)


def payment_match_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Replay the order and receipt logs through `live_receipt_match` and return the matches."""
    replay = Replay(spark, input_dir, [ORDER_LOG, RECEIPT_LOG], cover_disorder=True)
    return replay.through(live_receipt_match, output_dir, **options)


def payment_reconciliation(
    spark: SparkSession, input_dir: str, *, tolerance: int = TOLERANCE
) -> DataFrame:
    """Compute the match count and reconciliation status of every payment and receipt.

    Returns one row per record with `side`, `matches` and `status`. The status is `matched`
    (exactly one match), `multiple`, `outside_window` (the other side has the transaction ID, but
    only outside the tolerance) or `missing`.
    """
    payments = ORDER_LOG.read(spark, input_dir).where(F.col("event_type") == PAY)
    records = _union_payments_and_receipts(
        payments.select("seq", "tx_id", "ts"), RECEIPT_LOG.read(spark, input_dir)
    )
    status = (
        F.when(F.col("matches") == 1, "matched")
        .when(F.col("matches") > 1, "multiple")
        .when(F.col("partners") > 0, "outside_window")
        .otherwise("missing")
    )
    return (
        _with_matches(records, tolerance).withColumn("status", status).drop("partners")
    )


def order_settlement_hourly(
    spark: SparkSession,
    input_dir: str,
    *,
    timeout: int = TIMEOUT,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """Count the orders paid on time, paid late, unpaid and receipted per creation hour.

    An hour with few receipts can indicate a provider outage. `paid`, `paid_late` and `unpaid` sum
    to `created`, and an order is `receipted` if any of its payments has a matching receipt.
    """
    events = ORDER_LOG.read(spark, input_dir).where(all_not_null(*REQUIRED_COLUMNS))
    match_counts = _with_matches(
        _union_payments_and_receipts(events, RECEIPT_LOG.read(spark, input_dir)),
        tolerance,
    )
    has_receipt = F.bool_or(~is_create() & (F.col("matches") > 0)).alias("receipted")
    orders = classify_orders(
        match_counts.where("side = 'payment'"), timeout, has_receipt
    )
    statuses = ("paid", "paid_late", "unpaid")
    return (
        orders.where("create_ts IS NOT NULL")
        .groupBy(window_end("create_ts", HOUR).alias("window_end"))
        .agg(
            F.count("*").alias("created"),
            *[
                F.count_if(F.col("status") == status).alias(status)
                for status in statuses
            ],
            F.count_if("receipted").alias("receipted"),
        )
    )


def _union_payments_and_receipts(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and receipts, tagged with `side`, and drop rows with a null timestamp."""
    records = payments.select(F.lit("payment").alias("side"), "*").unionByName(
        receipts.select(F.lit("receipt").alias("side"), "seq", "tx_id", "ts"),
        allowMissingColumns=True,
    )
    return records.where("ts IS NOT NULL")


def _with_matches(records: DataFrame, tolerance: int) -> DataFrame:
    """Add the `matches` and `partners` counts. Rows without a transaction ID skip the shuffle."""
    is_payment = F.col("side") == "payment"
    match_counts = count_interval_matches(
        records.where(_has_transaction_id()), ["tx_id"], is_payment, tolerance
    )
    records_without_tx_id = records.where("tx_id IS NULL OR tx_id = ''")
    return match_counts.unionByName(
        records_without_tx_id.selectExpr("*", "0L AS matches", "0L AS partners")
    )
