"""Generate a full set of small synthetic logs that exercise edge cases in the jobs.

Each log is skewed, with one hot key in at least a third of its rows. Timestamps have many ties,
arrive out of order, and span the Unix epoch, which is also a day boundary. The data includes null,
misspelled, extreme and deliberately corrupted values, as well as duplicate records. The last
record's timestamp is in milliseconds instead of seconds.
"""

import math
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from pulseloom.sources import tables
from pulseloom.sources.feeds import LAYOUTS
from pulseloom.sources.tables import Table
from tests.support.logs import append_log_file

SENSOR_IDS = [
    *["sensor_1"] * 24,
    *["sensor_10"] * 6,
    *[
        "sensor_1 ",
        "Sensor_1",
        "",
        "___",
        "_a__b_",
        'a|b"c',
        "two\nlines\r",
        "探_🌡",
        "50%+\\N",
    ],
]
WORDS = ["the"] * 4 + ["", "", "The", "a\tb", "é", "e\u0301", "🌡", "x\ry"]
INVALID_NUMBERS = [
    "",
    " 5",
    "5 ",
    "1.",
    ".5",
    "1e999",
    "NaN",
    "0x1",
    "1d",
    "٣",
    "9" * 20,
    '"7"',
]
EDGE_CASE_NUMBERS = ["+7", "007", "-0", "3000000000", "2.5e1", "1E2"]


def write_edge_case_logs(log_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_skewed_key(max_key: int) -> int:
        return 1 if rng.random() < 0.4 else rng.randint(-2, max_key)

    def generate_records(
        num_records: int, span_seconds: int, make_record: Callable[[int], tuple]
    ) -> list[tuple]:
        records = []
        for index in range(num_records):
            delay = choice([0] * 12 + [1, 2, 3, 4, 5, 20, 70, 90, span_seconds // 5])
            values = make_record(
                index * span_seconds // num_records - span_seconds // 3 - delay
            )
            record = tuple(None if rng.random() < 0.02 else value for value in values)
            records += [record] * choice([1] * 20 + [2])
        return [*records, make_record(1_709_078_400_000)]

    def write_table(table: Table, records: list[tuple], add_seq: bool = True) -> None:
        rows = [
            (7 * index - 500, *row) if add_seq else row
            for index, row in enumerate(records)
        ]
        rng.shuffle(rows)
        append_log_file(log_dir, table, rows[::2])
        append_log_file(log_dir, table, rows[1::2])

    def make_behavior_event(ts: int) -> tuple:
        behavior = choice(["pv"] * 10 + ["buy", "buy", "cart", "fav", "PV", "pv "])
        return (
            sample_skewed_key(60),
            sample_skewed_key(9),
            sample_skewed_key(3),
            behavior,
            ts - ts % 60,
        )

    def make_click_event(ts: int) -> tuple:
        user_id, ad_id = (
            (1, 1)
            if rng.random() < 0.6
            else (sample_skewed_key(4), sample_skewed_key(4))
        )
        return (
            user_id,
            ad_id,
            choice(["north", "north", "North", "", "süd"]),
            "town",
            ts,
        )

    def make_login_event(ts: int) -> tuple:
        user_id = sample_skewed_key(30)
        ip_address = choice(
            [f"192.0.2.{user_id // 3}"] * 40 + [f"192.0.2.{user_id // 3 + 1}", ""]
        )
        return (
            user_id,
            ip_address,
            choice(["fail"] * 6 + ["success", "success", "FAIL"]),
            ts,
        )

    def make_tx_id() -> str:
        return choice([f"t{sample_skewed_key(120)}"] * 8 + ["", "T1"])

    def make_order_event(ts: int) -> tuple:
        event_type = choice(["create"] * 8 + ["pay"] * 4 + ["voucher", "CREATE", ""])
        return (
            choice([1, ts // 400, ts // 400 - 2]),
            event_type,
            make_tx_id(),
            ts - ts % 50,
        )

    def make_receipt(ts: int) -> tuple:
        return (
            make_tx_id(),
            choice(["wallet", "bankcard"]),
            ts - ts % 50 + choice([0, 0, 1]),
        )

    temperatures = dict.fromkeys(SENSOR_IDS, 28.0)

    def make_reading(ts: int) -> tuple:
        sensor_id = choice(SENSOR_IDS)
        temperatures[sensor_id] += choice([0.0] * 6 + [0.25] * 6 + [-0.5, 10.0])
        if temperatures[sensor_id] > 55:
            temperatures[sensor_id] = choice([-4.0, 30.0])
        return (
            sensor_id,
            ts,
            choice([temperatures[sensor_id]] * 60 + [math.nan, math.inf, -math.inf]),
        )

    def make_access_log_line(ts: int) -> tuple:
        timestamp = (
            datetime(1970, 1, 1) + timedelta(seconds=min(ts, 10**11))
        ).strftime("%d/%m/%Y:%X")
        timestamp = choice(
            [timestamp] * 60
            + ["30/02/2024:00:00:00", "01/01/1970:24:00:00", timestamp[1:]]
        )
        url = choice(
            ["/"] * 6
            + ["/a", "/A", "/\uffee", "/🌡", "", f"/tail?{sample_skewed_key(99)}"]
        )
        line = f"192.0.2.1 {choice(['-', '', 'u1'])} - {timestamp} +0800 GET {url}"
        corrupted_lines = [line + "\r", line + "\r\r", line + " 200", line[:30], ""]
        corrupted_lines.append(line.replace(" ", "  ", 1))
        return (choice([line] * 30 + corrupted_lines),)

    def make_text_line(_: int) -> tuple:
        words = [choice(WORDS) for _ in range(6)]
        return (
            " ".join(words[: rng.randint(0, 6)]) + choice(["", "", " ", "\r", "\r\r"]),
        )

    def make_feed_line(feed: str, ts: int) -> str:
        defaults = {
            "ts": ts,
            "behavior": choice(["pv", "pv", "buy"]),
            "tx_id": choice(["", "t1"]),
        }
        defaults |= {
            "sensor_id": choice(SENSOR_IDS[:33]),
            "temperature": choice(["30", "-4.25", "0.1"]),
        }
        fields = [
            str(defaults.get(name, sample_skewed_key(9)))
            for name in LAYOUTS.get(feed, ["ts"])
        ]
        if rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = choice(
                INVALID_NUMBERS + EDGE_CASE_NUMBERS
            )
        line = ",".join(fields)
        corrupted_lines = [
            line + "\r",
            line + "\r\r",
            line + ",x",
            line + ",",
            line[:3],
            "",
        ]
        return choice([line] * 20 + corrupted_lines)

    def make_message(ts: int) -> tuple:
        value = make_feed_line("sensor", ts).encode()
        corrupted_values = [b"\xff" + value, b"\xf0\x9f\x8c" + value, value + b"\xe6"]
        return None, choice([value] * 20 + corrupted_values)

    write_table(
        tables.USER_BEHAVIOR, generate_records(1500, 20_000, make_behavior_event)
    )
    write_table(tables.AD_CLICK_LOG, generate_records(700, 9000, make_click_event))
    write_table(tables.LOGIN_LOG, generate_records(900, 500, make_login_event))
    write_table(tables.ORDER_LOG, generate_records(700, 60_000, make_order_event))
    write_table(tables.RECEIPT_LOG, generate_records(400, 60_000, make_receipt))
    readings = enumerate(generate_records(1500, 1200, make_reading))
    write_table(
        tables.SENSOR_READINGS,
        [(*row, 10**9 + 750_000 * index) for index, row in readings],
    )
    write_table(
        tables.WATER_LEVELS,
        generate_records(
            400, 1000, lambda ts: (choice(SENSOR_IDS), ts, sample_skewed_key(9))
        ),
    )
    write_table(tables.ACCESS_LOG, generate_records(700, 4000, make_access_log_line))
    write_table(tables.WORD_LINES, generate_records(300, 1000, make_text_line))

    lines = [
        (feed, f"{sample_skewed_key(25)}.csv", *line)
        for feed in [*LAYOUTS, "Sensor"]
        for line in generate_records(
            120, 9000, lambda ts, feed=feed: (make_feed_line(feed, ts),)
        )
    ]
    write_table(tables.FEED_LINES, lines)
    messages = [
        (sample_skewed_key(3), offset, *row, offset * 10**6)
        for offset, row in enumerate(generate_records(400, 900, make_message))
    ]
    write_table(tables.SENSOR_TOPIC, messages + messages[::9], add_seq=False)
    return str(log_dir)
