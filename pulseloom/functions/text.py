"""Text decoding and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseloom.functions import as_column


def utf8_text(data: Column | str) -> Column:
    """Decode bytes as UTF-8; each malformed sequence becomes U+FFFD."""
    return F.make_valid_utf8(as_column(data).cast("string"))


def without_carriage_return(line: Column | str) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def format_record(name: str, *fields: Column | str) -> Column:
    """Format a record as `Name(a,b,c)`, without spaces or quoting."""
    return F.concat(F.lit(f"{name}("), F.concat_ws(",", *fields), F.lit(")"))
