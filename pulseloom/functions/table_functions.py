"""Lateral joins with user-defined table functions (UDTFs), which emit zero or more rows per row."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableFunction:
    """A table function with input schema `reads` (e.g. `"url string"`) and output `schema`.

    `body` is either a SQL expression that returns an array of structs and runs in the JVM, or a
    Python function that takes the input column values and yields tuples.
    """

    name: str
    reads: str
    schema: str
    body: str | Callable[..., Iterable[tuple]]

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def join(self, df: DataFrame) -> DataFrame:
        """Lateral join `df` with the function, repeating each input row per generated row."""
        if isinstance(self.body, str):
            struct_array = F.expr(self.body).cast(f"array<struct<{self.schema}>>")
            return df.select("*", F.inline(struct_array))
        return df.lateralJoin(
            self._in_python()(*(F.col(c).outer() for c in self._arguments))
        )

    def register(self, spark: SparkSession) -> str:
        """Register the function under its name, and return the SQL call to use after `LATERAL`."""
        if isinstance(self.body, str):
            spark.sql(f"""
                CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.reads})
                RETURNS TABLE ({self.schema}) RETURN SELECT inline({self.body})""")
        else:
            spark.udtf.register(self.name, self._in_python())
        return f"{self.name}({', '.join(self._arguments)})"

    @property
    def _arguments(self) -> list[str]:
        return StructType.fromDDL(self.reads).names

    def _in_python(self):
        body = self.body

        class RowGenerator:
            def eval(self, *args):
                yield from body(*args)

        return F.udtf(RowGenerator, returnType=self.schema)
