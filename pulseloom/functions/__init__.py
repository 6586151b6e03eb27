"""Column expressions shared by the jobs: time arithmetic, text and numbers."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column if needed, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def all_not_null(*cols: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, supports predicate pushdown."""
    return reduce(operator.and_, map(F.isnotnull, cols))
