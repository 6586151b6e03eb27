"""Parse comma-separated logs with no header or quoting.

Fields are never trimmed, empty strings are preserved, and extra fields are ignored. Lines are split
manually because Spark's CSV reader is more permissive and converts empty strings to null.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from pulseloom.functions.numbers import decimal_text, parse_double, parse_integer
from pulseloom.functions.text import without_carriage_return
from pulseloom.plans.reuse import with_columns_once

# Field names for each feed, in the order they appear in a line.
LAYOUTS = {
    "behavior": ("user_id", "item_id", "category_id", "behavior", "ts"),
    "ad_click": ("user_id", "ad_id", "province", "city", "ts"),
    "login": ("user_id", "ip", "event_type", "ts"),
    "order": ("order_id", "event_type", "tx_id", "ts"),
    "receipt": ("tx_id", "pay_channel", "ts"),
    "sensor": ("sensor_id", "ts", "temperature"),
    "water": ("sensor_id", "ts", "height"),
}

# Data type of each field, shared by all feeds that contain it.
FIELD_TYPES = {
    "ts": "bigint",
    "user_id": "bigint",
    "item_id": "bigint",
    "category_id": "bigint",
    "behavior": "string",
    "ad_id": "bigint",
    "province": "string",
    "city": "string",
    "ip": "string",
    "event_type": "string",
    "order_id": "bigint",
    "tx_id": "string",
    "pay_channel": "string",
    "sensor_id": "string",
    "temperature": "double",
    "height": "int",
}


def parse_feed(lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse a batch or streaming `line` column into typed `feed` fields and a rejection `reason`."""
    positions = {name: str(position) for position, name in enumerate(LAYOUTS[feed])}
    return _parse(lines_df, positions, width=str(len(positions)))


def parse_mixed_feeds(lines_df: DataFrame) -> DataFrame:
    """Parse all feeds in a single pass, using the layout named in each row's `feed` column.

    Adds every field in `FIELD_TYPES`. Fields that are not part of a row's feed are null.
    """
    feeds_sql = ", ".join(f"'{feed}'" for feed in LAYOUTS)
    indexed_df = lines_df.selectExpr(
        "*", f"int(array_position(array({feeds_sql}), feed)) - 1 AS _feed"
    )

    def build_lookup_sql(get_value: Callable[[tuple[str, ...]], int | str]) -> str:
        return f"get(array({', '.join(str(get_value(layout)) for layout in LAYOUTS.values())}), _feed)"

    positions = {
        name: build_lookup_sql(
            lambda layout: layout.index(name) if name in layout else "NULL"
        )
        for name in FIELD_TYPES
    }
    return _parse(indexed_df, positions, width=build_lookup_sql(len)).drop("_feed")


def format_feed_line(schema: str) -> Column:
    """Serialize the fields of `schema` as a comma-separated line, the inverse of parsing."""
    fields = [
        (
            decimal_text(field.name)
            if field.dataType == DoubleType()
            else F.col(field.name)
        )
        for field in StructType.fromDDL(schema)
    ]
    return F.concat_ws(",", *fields)


def _parse(lines_df: DataFrame, positions: Mapping[str, str], width: str) -> DataFrame:
    """Parse lines using SQL expressions for field `positions` and required field count `width`."""
    split_df = with_columns_once(
        lines_df, _fields=F.split(without_carriage_return("line"), ",")
    )
    raw_fields = {
        name: F.expr(f"get(_fields, {position})")
        for name, position in positions.items()
    }
    numeric_fields = {
        name: _parse_number(text, FIELD_TYPES[name])
        for name, text in raw_fields.items()
        if FIELD_TYPES[name] != "string"
    }
    numeric_checks = " ".join(
        f"WHEN {name} IS NULL AND {positions[name]} IS NOT NULL THEN 'bad_{name}'"
        for name in numeric_fields
    )
    reject_reason = F.expr(f"""
        CASE WHEN {width} IS NULL THEN 'unknown_feed'
             WHEN line IS NULL THEN 'null_line'
             WHEN size(_fields) < {width} THEN 'missing_fields'
             {numeric_checks}
        END""")
    fields = [
        name if name in numeric_fields else text.alias(name)
        for name, text in raw_fields.items()
    ]
    parsed_df = with_columns_once(split_df, **numeric_fields)
    return parsed_df.select(*lines_df.columns, *fields, reject_reason.alias("reason"))


def _parse_number(text: Column, data_type: str) -> Column:
    return (
        parse_double(text) if data_type == "double" else parse_integer(text, data_type)
    )
