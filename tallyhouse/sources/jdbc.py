"""JDBC access to a relational database: loads with row count validation, reads and views."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from tallyhouse.operators.conform import describe_schema

logger = logging.getLogger(__name__)

# Config prefix for ``url`` and any other Spark JDBC data source option.
SETTINGS_PREFIX = "spark.tallyhouse.serving."

_MAX_LOAD_ATTEMPTS = 3


class IncompleteLoadError(RuntimeError):
    """The row count in the serving store does not match the number of rows written."""


def validate_row_count(table: str, actual_count: int, expected_count: int) -> None:
    """Raise ``IncompleteLoadError`` if a serving table does not have the expected row count."""
    if actual_count != expected_count:
        raise IncompleteLoadError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )
    logger.info("served %d rows as %s", expected_count, table)


@dataclass(frozen=True)
class JdbcStore:
    """A JDBC database accessed by at most ``connections`` concurrent tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @staticmethod
    def is_configured(spark: SparkSession) -> bool:
        """Return whether the session config specifies a JDBC URL."""
        return bool(spark.conf.get(f"{SETTINGS_PREFIX}url", None))

    @classmethod
    def from_settings(cls, spark: SparkSession) -> JdbcStore:
        """Create a store from the JDBC options in the session config."""
        if not cls.is_configured(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        options = {
            key.removeprefix(SETTINGS_PREFIX): spark.conf.get(key)
            for key in spark.conf.getAll
            if key.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url")
        connections = int(options.pop("numPartitions", cls.connections))
        return cls(spark, url, options, connections)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``, which should be a scan of materialized data.

        Rows are loaded into a staging table, counted, and moved to the target in one transaction.
        Readers never see a partial load, and a failed load leaves the existing rows intact. Views,
        indexes and grants are preserved unless the schema changed, in which case the table itself
        is replaced.
        """
        staging_table = f"{table}_incoming"
        expected_count = df.count()
        self._load(staging_table, df, expected_count)
        columns = ", ".join(map(self.quote, df.columns))
        reload_statements = [
            f"DELETE FROM {table}",
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
            f"DROP TABLE {staging_table}",
        ]
        with self._transaction() as connection:
            target_schema = _get_table_columns(connection, table)
            swap_statements = [f"DROP TABLE {table}"] if target_schema else []
            swap_statements.append(self._renaming(staging_table, table))
            for statement in (
                reload_statements
                if target_schema == _get_table_columns(connection, staging_table)
                else swap_statements
            ):
                connection.createStatement().execute(statement)
        validate_row_count(table, self.count(table), expected_count)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table or view, optionally range-partitioned on the numeric column ``split_by``."""
        reader = self._reader().option("dbtable", table)
        if split_by is None or self.connections == 1:
            return reader.load()
        column = self.quote(split_by)
        min_value, max_value = self._first_row(
            f"SELECT MIN({column}), MAX({column}) FROM {table}"
        )
        return reader.load(
            partitionColumn=split_by,
            lowerBound=math.floor(min_value or 0),
            upperBound=math.ceil(max_value or 0),
            numPartitions=self.connections,
        )

    def count(self, table: str) -> int:
        """Return the row count of a table or view, computed in the database."""
        return int(self._first_row(f"SELECT COUNT(*) FROM {table}")[0])

    def define_view(self, view: str, query: str) -> None:
        """Create or replace a view."""
        with self._transaction() as connection:
            statement = connection.createStatement()
            if _get_table_columns(connection, view):
                statement.execute(f"DROP VIEW {view}")
            statement.execute(f"CREATE VIEW {view} AS {query}")

    def describe(self, table: str) -> DataFrame:
        """Return ``column_name``, ``column_no`` and ``data_type`` from the database metadata."""
        with self._transaction() as connection:
            columns = _get_table_columns(connection, table)
        if not columns:
            raise LookupError(f"the serving store has no table {table}")
        return describe_schema(self.spark, columns)

    def quote(self, column: str) -> str:
        """Quote a column name in the database's dialect."""
        quote_char = self._quotation_mark
        return f"{quote_char}{column.replace(quote_char, 2 * quote_char)}{quote_char}"

    @cached_property
    def _quotation_mark(self) -> str:
        with self._transaction() as connection:
            return connection.getMetaData().getIdentifierQuoteString().strip()

    @cached_property
    def _connector(self) -> JavaObject:
        """Return the configured ``java.sql.Driver``, defaulting to one that accepts the URL.

        Uses the thread's context class loader, the only one that sees jars submitted with the job.
        """
        java = self.spark._jvm.java
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        if driver_class := self.options.get("driver"):
            return loader.loadClass(driver_class).newInstance()
        drivers = java.util.ServiceLoader.load(
            loader.loadClass("java.sql.Driver"), loader
        )
        for driver in drivers.iterator():
            if driver.acceptsURL(self.url):
                return driver
        raise LookupError(
            "no JDBC library on the class path accepts the serving store's URL"
        )

    def _renaming(self, old_name: str, new_name: str) -> str:
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def _load(self, table: str, df: DataFrame, expected_count: int) -> None:
        """Load ``df`` into ``table``, retrying on a row count mismatch.

        A task that is retried after committing inserts duplicate rows.
        """
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._writer(df, table).save(mode="overwrite")
            if (actual_count := self.count(table)) == expected_count:
                return
            logger.warning(
                "%s received %d rows instead of %d", table, actual_count, expected_count
            )
        raise IncompleteLoadError(
            f"{table} received {actual_count} rows instead of {expected_count}"
        )

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(url=self.url, fetchsize=10_000)
        return reader.options(**self.options)

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(
            url=self.url,
            dbtable=table,
            batchsize=10_000,
            numPartitions=self.connections,
        )
        return writer.options(**self.options)

    def _first_row(self, query: str) -> list:
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getObject(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Connect with ``options`` as JDBC properties; commit on success, roll back on error."""
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = self._connector.connect(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _get_table_columns(connection: JavaObject, table: str) -> list[tuple[str, str]]:
    """Return a table or view's columns as ordered (name, type) pairs; empty if it does not exist."""
    metadata = connection.getMetaData()
    table_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    result = metadata.getColumns(
        connection.getCatalog(), connection.getSchema(), table_name, None
    )
    columns = []
    while result.next():
        # getColumns treats the name as a LIKE pattern, where an underscore matches any character.
        if result.getString("TABLE_NAME") == table_name:
            columns.append(
                (result.getString("COLUMN_NAME"), result.getString("TYPE_NAME"))
            )
    return columns
