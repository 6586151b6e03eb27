"""All input lines are synthetic test data; invalid lines are intentionally malformed."""

from pulseloom.sources.access_log import parse_requests
from pulseloom.sources.feeds import parse_feed, parse_mixed_feeds
from pulseloom.sources.parsed import select_valid
from tests.support.compare import collect_sorted_rows


def make_lines(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_valid_edge_case_feed_lines_are_parsed(spark):
    lines = ["7,create,,100\r", "+08,pay,t1,-5,extra,", '9," pay", t2 ,0']
    assert collect_sorted_rows(
        select_valid(parse_feed(make_lines(spark, lines), "order"))
    ) == [
        (7, "create", "", 100),
        (8, "pay", "t1", -5),
        (9, '" pay"', " t2 ", 0),
    ]


def test_malformed_feed_lines_have_expected_rejection_reasons(spark):
    expected_reasons = {
        ("water", "a,1,2147483647"): None,
        ("water", "a,1,2147483648"): "bad_height",
        ("water", "a,1,2\r\r"): "bad_height",
        ("sensor", "a, 1,2"): "bad_ts",
        ("sensor", "a,1,NaN"): "bad_temperature",
        ("sensor", "a;1;2"): "missing_fields",
        ("sensor", ""): "missing_fields",
        ("sensor", None): "null_line",
        ("Sensor", "a,1,2"): "unknown_feed",
        ("login", ",ip,fail,1"): "bad_user_id",
    }
    parsed_df = parse_mixed_feeds(
        spark.createDataFrame(list(expected_reasons), "feed string, line string")
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(parsed_df, "feed", "line", "reason")
    } == expected_reasons


def test_request_timestamp_is_parsed_as_utc_ignoring_offset(spark):
    lines = ["192.0.2.7  - 29/02/2024:23:59:59 +0800 GET /a?b=1 HTTP/1.1\r"]
    assert collect_sorted_rows(
        select_valid(parse_requests(make_lines(spark, lines)))
    ) == [("192.0.2.7", "", 1_709_251_199, "GET", "/a?b=1")]


def test_malformed_requests_have_expected_rejection_reasons(spark):
    invalid_timestamps = [
        "29/02/2023:00:00:00",
        "01/13/2024:00:00:00",
        "01/01/2024:24:00:00",
    ]
    invalid_timestamps += [
        "01/01/2024:00:00:60",
        "1/01/2024:00:00:00",
        "01/01/2024:00:00:00Z",
        "",
    ]
    expected_reasons = {
        f"ip - - {ts} +0000 GET /": "bad_time" for ts in invalid_timestamps
    }
    expected_reasons |= {
        "ip - - 01/01/2024:00:00:00 +0000 GET \r": "empty_url",
        None: "null_line",
    }
    expected_reasons |= {
        "ip\t-\t-\t01/01/2024:00:00:00\t+0000\tGET\t/": "missing_fields"
    }
    assert (
        dict(
            collect_sorted_rows(
                parse_requests(make_lines(spark, expected_reasons)), "line", "reason"
            )
        )
        == expected_reasons
    )
