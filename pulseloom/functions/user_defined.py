"""A parameterised hash UDF and a tokenizing table function, usable from DataFrames and SQL."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Id hash parameters: the base of the polynomial string hash, and the offset added after scaling.
HASH_BASE = 31
HASH_OFFSET = -10_000


def _polynomial_hashes(texts: list[str]) -> np.ndarray:
    """Compute the base-31 polynomial hash of each string's UTF-16 code units, modulo 2**32."""
    encoded = [text.encode("utf-16-le") for text in texts]
    code_units = np.frombuffer(b"".join(encoded), dtype="<u2").astype(np.uint32)
    lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 2
    ends = np.cumsum(lengths)
    exponents = (np.repeat(ends, lengths) - 1 - np.arange(len(code_units))).astype(
        np.uint32
    )
    prefix_sums = np.zeros(len(code_units) + 1, dtype=np.uint32)
    np.cumsum(
        code_units * np.uint32(HASH_BASE) ** exponents,
        dtype=np.uint32,
        out=prefix_sums[1:],
    )
    return prefix_sums[ends] - prefix_sums[ends - lengths]


def scaled_hash(factor: int):
    """Return a scalar UDF computing a string's 32-bit polynomial hash, times `factor`, minus 10000.

    Call it on a column, or register it for SQL with `spark.udf.register`. Ids repeat, so each
    distinct id is hashed once per Arrow batch. That is several times faster than folding over
    the characters of every row with built-in functions.
    """

    @F.arrow_udf("int")
    def hash_texts(texts: pa.Array) -> pa.Array:
        dict_encoded = texts.dictionary_encode()
        hashes = _polynomial_hashes(dict_encoded.dictionary.to_pylist())
        scaled = hashes * np.uint32(factor % 2**32) + np.uint32(HASH_OFFSET % 2**32)
        return pa.array(scaled.view(np.int32)).take(dict_encoded.indices)

    return hash_texts


def register_token_table(spark: SparkSession, name: str = "split_tokens") -> None:
    """Register the table function `name(text, separator)`, which returns one row per token.

    Its columns are `token_no` (1-based), `word` and `word_length`. Join it to a table with
    `LATERAL name(column, '_')`. The body is SQL, so Spark inlines it as a plain generator.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING, separator STRING)
        RETURNS TABLE (token_no INT, word STRING, word_length INT)
        RETURN SELECT inline(transform(
            {_tokens_sql("text", "separator")}, (word, at) -> struct(at + 1, word, length(word))
        ))""")


def join_tokens(df: DataFrame, column: str, separator: str) -> DataFrame:
    """Explode `column` into one row per token, like a lateral join with `split_tokens`."""
    if not separator:
        raise ValueError("the separator must not be empty")
    tokens = F.expr(
        _tokens_sql(f"`{column}`", f"string(X'{separator.encode().hex()}')")
    )
    joined = df.select("*", F.posexplode(tokens).alias("token_no", "word"))
    return joined.withColumns(
        {"token_no": F.col("token_no") + 1, "word_length": F.length("word")}
    )


def _tokens_sql(text: str, separator: str) -> str:
    """Build SQL that splits `text` on a literal separator. Both arguments are SQL expressions.

    Trailing empty tokens are dropped, while leading and inner ones are kept. A string of only
    separators therefore has no tokens, but the empty string yields a single empty token.
    """
    pattern = rf"regexp_replace({separator}, r'[\\.$|()\[{{^?*+]', r'\\$0')"
    tokens = f"split({text}, {pattern})"
    last_token = f"try_element_at(array_remove({tokens}, ''), -1)"
    token_count = (
        f"size({tokens}) + 1 - array_position(reverse({tokens}), {last_token})"
    )
    trimmed = f"trim(TRAILING {separator} FROM {text})"
    return f"""
        CASE WHEN {text} = '' THEN array('')
             WHEN length({separator}) > 1 THEN slice({tokens}, 1, int(coalesce({token_count}, 0)))
             WHEN {trimmed} = '' THEN array()
             ELSE split({trimmed}, {pattern})
        END"""
