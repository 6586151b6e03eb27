"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "ka ki ko ta tu ri ro ik ak".split(),
    "south": "la le lu ma mi no ne él ua".split(),
    "east": "жа жи да ду ве во зо ыш".split(),
}


def make_prose(seed: int, num_words: int = 80, language: str = "north") -> str:
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
    )


def make_low_quality_text(seed: int, num_words: int = 80) -> str:
    """Generate text with one of four quality defects, selected by the seed."""
    words = make_prose(seed, num_words).split()
    variants = [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(words[i // 20] for i in range(num_words)),
    ]
    return variants[seed % 4]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, plus one that needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in [*names, "odd.name"]})


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect the values of one column, or tuples of several columns, sorted by `key`."""
    table = df.toArrow().sort_by(key)
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))
