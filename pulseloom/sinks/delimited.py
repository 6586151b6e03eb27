"""Headerless delimited text tables whose values round-trip losslessly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Percent-encode strings containing leading or trailing spaces, control characters, common
# delimiters, or quoting and encoding characters. Quoting line breaks would also work, but
# Spark cannot split files with multiline records.
_NEEDS_ENCODING = r'\A |[\p{C}|,;"\\%+]| \z'

_OPTIONS = {"header": False, "nullValue": r"\N", "lineSep": "\n"}


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Append `df` to the table at `path`, one line per row."""

    def encode(text: Column) -> Column:
        return F.when(text.rlike(_NEEDS_ENCODING), F.url_encode(text)).otherwise(text)

    encoded_df = df.withColumns(
        {name: encode(F.col(name)) for name in _text_columns(df)}
    )
    encoded_df.write.csv(path, mode="append", sep=separator, **_OPTIONS)


def register_delimited(
    spark: SparkSession,
    view_name: str,
    path: str,
    schema: StructType | str,
    separator: str = ",",
) -> DataFrame:
    """Register the table at `path` as the temporary view `view_name` and return its DataFrame."""
    raw_df = spark.read.csv(path, schema, sep=separator, mode="FAILFAST", **_OPTIONS)
    decoded_df = raw_df.withColumns(
        {name: F.url_decode(name) for name in _text_columns(raw_df)}
    )
    decoded_df.createOrReplaceTempView(view_name)
    return decoded_df


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]
