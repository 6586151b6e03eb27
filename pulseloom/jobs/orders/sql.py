"""DuckDB SQL reference queries for the order jobs."""

from pulseloom.jobs.sql_parts import end_of

ORDER_STATUS = """
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
           min(ts) FILTER (event_type != 'create') AS pay_ts,
           CASE WHEN pay_ts IS NULL THEN 'unpaid'
                WHEN create_ts IS NULL THEN 'pay_without_create'
                WHEN pay_ts - create_ts <= 900 THEN 'paid'
                ELSE 'paid_late' END AS status
    FROM order_log WHERE order_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
    GROUP BY order_id"""

_CREATES = """
    SELECT c.order_id, c.seq AS create_seq, p.seq AS pay_seq, c.ts AS create_ts, p.ts AS pay_ts,
           p.tx_id
    FROM order_log c LEFT JOIN order_log p
      ON p.order_id = c.order_id AND p.event_type = 'pay'
     AND (p.ts, p.seq) > (c.ts, c.seq) AND p.ts - c.ts < 900
    WHERE c.event_type = 'create' AND c.order_id IS NOT NULL AND c.ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY p.ts, p.seq) = 1"""

PAID_CREATES = f"SELECT * FROM ({_CREATES}) WHERE pay_seq IS NOT NULL"

TIMED_OUT_CREATES = f"""
    SELECT create_seq, order_id, create_ts, create_ts + 900 AS deadline
    FROM ({_CREATES}) WHERE pay_seq IS NULL"""

CREATE_OUTCOMES = f"""
    SELECT create_seq, order_id, create_ts, if(pay_seq IS NULL, 'timeout', 'matched') AS outcome,
           coalesce(pay_ts, create_ts + 900) AS settled_ts
    FROM ({_CREATES})"""

RECEIPT_PAIRS = """
    SELECT o.seq AS order_seq, r.seq AS receipt_seq, tx_id, order_id, event_type, o.ts AS order_ts,
           pay_channel, r.ts AS receipt_ts
    FROM order_log o JOIN receipt_log r USING (tx_id)
    WHERE tx_id != '' AND abs(o.ts - r.ts) <= 300"""

UNTYPED_RECEIPT_PAIRS = f"SELECT * EXCLUDE event_type FROM ({RECEIPT_PAIRS})"

RECONCILIATION = """
    WITH sides AS (
        SELECT 'payment' AS side, seq, tx_id, ts FROM order_log
        WHERE event_type = 'pay' AND ts IS NOT NULL
        UNION ALL SELECT 'receipt', seq, tx_id, ts FROM receipt_log WHERE ts IS NOT NULL
    )
    SELECT a.*, count(*) FILTER (abs(a.ts - b.ts) <= 300) AS matches,
           CASE WHEN matches = 1 THEN 'matched'
                WHEN matches > 1 THEN 'multiple'
                WHEN count(b.seq) > 0 THEN 'outside_window'
                ELSE 'missing' END AS status
    FROM sides a LEFT JOIN sides b ON nullif(a.tx_id, '') = b.tx_id AND a.side != b.side
    GROUP BY a.side, a.seq, a.tx_id, a.ts"""

HOURLY_SETTLEMENT = f"""
    SELECT {end_of("create_ts", 3600)} AS window_end, count(*) AS created,
           count(*) FILTER (status = 'paid') AS paid,
           count(*) FILTER (status = 'paid_late') AS paid_late,
           count(*) FILTER (status = 'unpaid') AS unpaid,
           count(*) FILTER (
               order_id IN (SELECT order_id FROM ({RECEIPT_PAIRS}) WHERE event_type != 'create')
           ) AS receipted
    FROM ({ORDER_STATUS}) WHERE create_ts IS NOT NULL GROUP BY window_end"""
