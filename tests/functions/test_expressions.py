import math
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseloom.functions import time
from pulseloom.functions.numbers import (
    decimal_text,
    exceeds,
    parse_double,
    parse_integer,
)
from pulseloom.functions.text import utf8_text, without_carriage_return
from pulseloom.functions.user_defined import (
    join_tokens,
    register_token_table,
    scaled_hash,
)
from tests.support.compare import collect_sorted_rows

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_windows_are_epoch_aligned_for_negative_and_positive_timestamps(spark):
    timestamps = [-16, -15, -1, 0, 14, 15, 1_709_078_400_123]
    assert evaluate(spark, lambda x: time.floor_div(x, 15), timestamps, "bigint") == [
        ts // 15 for ts in timestamps
    ]
    assert evaluate(spark, lambda x: time.window_end(x, 15), timestamps, "bigint") == [
        ts // 15 * 15 + 15 for ts in timestamps
    ]


def test_window_end_is_null_on_bigint_overflow(spark):
    assert evaluate(
        spark, lambda x: time.window_end(x, 60), [2**63 - 1], "bigint"
    ) == [None]


def test_timestamps_are_formatted_in_utc(spark):
    assert evaluate(spark, time.utc_text, [0, 4_102_448_400], "bigint") == [
        "1970-01-01 00:00:00",
        "2100-01-01 01:00:00",
    ]


def test_integers_are_parsed_strictly(spark):
    valid = {"+7": 7, "-007": -7, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    invalid = ["", " 7", "7 ", "7\n", "7.0", "1e3", "٧", str(2**63), None]
    assert evaluate(spark, parse_integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_doubles_are_parsed_strictly(spark):
    valid = {"30": 30.0, "+1.50": 1.5, "-2E-1": -0.2, "1e-999": 0.0}
    invalid = ["", ".5", "5.", "NaN", "Infinity", "1e999", "1d", "0x1p3", "5\r", None]
    assert evaluate(spark, parse_double, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_nan_does_not_exceed_threshold(spark):
    values = [30.0, 30.1, math.nan, math.inf]
    assert evaluate(spark, lambda x: exceeds(x, 30), values, "double") == [
        False,
        True,
        False,
        True,
    ]


def test_decimal_text_keeps_fraction_and_uses_exponent_only_for_extreme_values(spark):
    cases = {30.0: "30.0", -4.25: "-4.25", 0.001: "0.001", 1e7: "1.0E7", 2e23: "2.0E23"}
    cases |= {-1.5e-4: "-1.5E-4", 1e100: "1.0E100"}
    assert evaluate(spark, decimal_text, cases, "double") == list(cases.values())


def test_decimal_text_is_shortest_round_trip_representation(spark):
    def count_significant_digits(text: str) -> int:
        return len(text.upper().split("E")[0].replace(".", "").strip("-0"))

    rng = random.Random(1)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    values += [
        rng.randint(1, 999) * 10.0**power for power in range(-12, 30) for _ in range(40)
    ]
    values = [value for value in values if 1e-300 < abs(value) < math.inf]
    texts = evaluate(spark, decimal_text, values, "double")
    assert [float(text) for text in texts] == values
    assert [count_significant_digits(text) for text in texts] == [
        count_significant_digits(repr(value)) for value in values
    ]


def test_strips_only_one_trailing_carriage_return(spark):
    lines = ["a\r", "a\r\r", "a\rb", "a\r\n", "🌡\r", "\r", None]
    expected = ["a", "a\r", "a\rb", "a\r\n", "🌡", "", None]
    assert evaluate(spark, without_carriage_return, lines) == expected


def test_malformed_utf8_replacement_matches_python(spark):
    rng = random.Random(2)
    alphabet = b"A\x80\xbf\xc0\xc2\xe0\xa0\x9f\xed\xf0\x90\xf4\x8f\xff"
    values = [bytes(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(3000)]
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, utf8_text, values, "binary") == expected


def test_known_id_hashes(spark):
    assert evaluate(spark, scaled_hash(23), ["", "sensor_1", None]) == [
        -10000,
        -1036134876,
        None,
    ]


@few_examples
@given(st.lists(st.text(max_size=400), min_size=30), st.integers(-(2**40), 2**40))
def test_id_hash_is_computed_over_utf16_code_units(spark, texts, factor):
    def reference_hash(text: str) -> int:
        value = 0
        for (code_unit,) in struct.iter_unpack(">H", text.encode("utf-16-be")):
            value = 31 * value + code_unit
        return (value * factor - 10000 + 2**31) % 2**32 - 2**31

    assert evaluate(spark, scaled_hash(factor), texts) == [
        reference_hash(text) for text in texts
    ]


@pytest.mark.parametrize("separator", ["_", "|", ".", "\\", "'", "__", "a_", "🌡"])
def test_tokenization_matches_between_dataframe_api_and_sql(spark, separator):
    rng = random.Random(3)
    parts = ["a", "_", "🌡", separator]
    texts = {"".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(300)}
    expected = []
    for text in texts:
        tokens = text.split(separator)
        while text and tokens and not tokens[-1]:
            tokens.pop()
        expected += [
            (text, position, token, len(token))
            for position, token in enumerate(tokens, 1)
        ]

    df = spark.createDataFrame([(text,) for text in [*texts, None]], "x string")
    register_token_table(spark, "pieces")
    sql = "SELECT * FROM {rows}, LATERAL pieces(x, :separator)"
    lateral_df = spark.sql(sql, {"separator": separator}, rows=df)
    assert collect_sorted_rows(join_tokens(df, "x", separator)) == sorted(expected)
    assert collect_sorted_rows(lateral_df) == sorted(expected)
