"""A `KeyedStore` backed by a JDBC table."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = "row_key"


@dataclass(frozen=True)
class JdbcTable:
    """Upserts each batch by loading a staging table from the executors, then merging atomically.

    `columns` maps column names to database types. Rows are matched on an extra `row_key` column,
    a hash of `keys`, because many databases ignore case or trailing spaces in strings and cannot
    index long strings. `properties` holds the connection settings, such as user and password.
    """

    spark: SparkSession
    url: str
    table: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def create(self) -> None:
        """Create the table. Call this once, before the first job that uses it."""
        self._execute(
            f"CREATE TABLE {self.table} ({self._definitions}, PRIMARY KEY ({ROW_KEY}))"
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        key_hash = F.sha2(F.to_json(F.struct(*self.keys)), 256)
        keyed_df = df.select(key_hash.alias(ROW_KEY), *self.columns)
        column_list = ", ".join(keyed_df.columns)
        staging_table = f"{self.table}_{uuid.uuid4().hex[:12]}"
        self._execute(f"CREATE TABLE {staging_table} ({self._definitions})")
        try:
            writer = keyed_df.write.option("numPartitions", self.max_connections)
            writer.jdbc(self.url, staging_table, "append", dict(self.properties))
            self._execute(
                f"DELETE FROM {self.table} WHERE {ROW_KEY} IN (SELECT {ROW_KEY} FROM {staging_table})",
                # Deduplicate, because a task retried after committing stages its rows twice.
                f"INSERT INTO {self.table} ({column_list}) SELECT DISTINCT {column_list} FROM {staging_table}",
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by the first hex digit of the key hash."""
        predicates = [f"{ROW_KEY} LIKE '{digit:x}%'" for digit in range(16)]
        df = self.spark.read.jdbc(
            self.url,
            self.table,
            predicates=predicates,
            properties=dict(self.properties),
        )
        return df.select(*self.columns)

    @property
    def _definitions(self) -> str:
        columns = {ROW_KEY: "VARCHAR(64) NOT NULL", **self.columns}
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

    def _connect(self):
        """Connect through Spark's connection factory, which also finds drivers from `--jars`."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        properties = jvm.PythonUtils.toScalaMap({**self.properties})
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.table, properties
        )
        return (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise
