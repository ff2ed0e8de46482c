"""Serving stores that expose published tables to dashboards, and default store selection."""

from __future__ import annotations

import logging
import tempfile
import uuid
from dataclasses import dataclass
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conform import describe_schema
from tallyhouse.sources.jdbc import SETTINGS_PREFIX, JdbcStore, validate_row_count
from tallyhouse.workspace import materialize, is_local_mode

logger = logging.getLogger(__name__)


class ServingStore(Protocol):
    """Named tables and views that can be queried with SQL."""

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the contents of a table."""

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table or view; ``split_by`` is a numeric partition column for parallel reads."""

    def define_view(self, view: str, query: str) -> None:
        """Create or replace a view."""

    def describe(self, table: str) -> DataFrame:
        """Return ``column_name``, ``column_no`` and ``data_type`` for each column of a table."""

    def quote(self, column: str) -> str:
        """Quote a column name for use in a view definition."""


@dataclass(frozen=True)
class SessionStore:
    """Materializes tables in shared scratch space and serves them as session-scoped temp views."""

    spark: SparkSession

    def overwrite(self, table: str, df: DataFrame) -> None:
        materialized_df = materialize(df, table)
        validate_row_count(table, materialized_df.count(), df.count())
        materialized_df.createOrReplaceTempView(table)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        return self.spark.table(table)

    def define_view(self, view: str, query: str) -> None:
        self.spark.sql(query).createOrReplaceTempView(view)

    def describe(self, table: str) -> DataFrame:
        return describe_schema(self.spark, self.spark.table(table).dtypes)

    def quote(self, column: str) -> str:
        return f"`{column}`"


def get_default_store(spark: SparkSession) -> ServingStore:
    """Return the JDBC store configured for the session, or a fallback for trial runs.

    Local mode uses a new schema in the embedded Derby database that ships with Spark. That database
    is visible only to its own process, so sessions with separate executors use temp views instead.
    """
    if JdbcStore.is_configured(spark):
        return JdbcStore.from_settings(spark)
    if is_local_mode(spark):
        return embedded_store(spark)
    logger.warning(
        "%surl is not set; serving views of this session instead", SETTINGS_PREFIX
    )
    return SessionStore(spark)


def embedded_store(spark: SparkSession) -> JdbcStore:
    """Return a store for a new, empty schema in the embedded database, which opens no port."""
    db_dir = _get_embedded_db_dir()
    properties = spark._jvm.System.getProperties()
    properties.putIfAbsent("derby.stream.error.file", f"{db_dir}/derby.log")
    # Skip disk syncs, since the data is not needed after the process exits.
    properties.putIfAbsent("derby.system.durability", "test")
    url = f"jdbc:derby:{db_dir}/database;create=true"
    return JdbcStore(spark, url, {"user": f"run_{uuid.uuid4().hex}"})


@cache
def _get_embedded_db_dir() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-serving-")
