"""Join strategy selection based on measured data size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Session config: the maximum size in bytes that `broadcast_if_small` will broadcast.
BROADCAST_SETTING = "spark.pulseloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_HASHED_ROW = 32
_BYTES_PER_VALUE = 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Scan a stored or cached DataFrame and add a broadcast hint if it fits the size threshold.

    Larger DataFrames use a shuffle join, where adaptive query execution (AQE) handles skew.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = _BYTES_PER_HASHED_ROW + _estimate_content_bytes(
        F.struct("*"), df.schema
    )
    total_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return F.broadcast(df) if total_bytes <= threshold else df


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    return _BYTES_PER_VALUE + F.coalesce(
        _estimate_content_bytes(value, data_type), F.lit(0)
    )


def _estimate_content_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes, excluding its fixed slot in a row, struct or array."""
    zero = F.lit(0).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return F.octet_length(value)
        case StructType():
            return sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                zero,
            )
        case ArrayType(elementType=element_type):
            return F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
        case MapType(keyType=key_type, valueType=value_type):
            entries_type = ArrayType(
                StructType().add("key", key_type).add("value", value_type)
            )
            return _estimate_content_bytes(F.map_entries(value), entries_type)
    return zero
