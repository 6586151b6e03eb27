"""Order payment jobs: status, deadlines, and reconciliation with provider receipts."""

from pulseloom.jobs.orders.deadlines import (
    live_payment_deadlines,
    order_pay_matches,
    order_pay_timeouts,
    order_timeouts_stream,
)
from pulseloom.jobs.orders.receipts import (
    live_receipt_match,
    order_settlement_hourly,
    payment_match_stream,
    payment_receipt_match,
    payment_reconciliation,
)
from pulseloom.jobs.orders.status import (
    live_order_status,
    order_status,
    order_status_stream,
    pay_delay_percentiles,
)

__all__ = [
    "live_order_status",
    "live_payment_deadlines",
    "live_receipt_match",
    "order_pay_matches",
    "order_pay_timeouts",
    "order_settlement_hourly",
    "order_status",
    "order_status_stream",
    "order_timeouts_stream",
    "pay_delay_percentiles",
    "payment_match_stream",
    "payment_receipt_match",
    "payment_reconciliation",
]
