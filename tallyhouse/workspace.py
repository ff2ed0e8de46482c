"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import default_settings
from tallyhouse.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Working directory of the innermost active ``materialize_steps`` call in this thread.
_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory configured for the session's intermediate data.

    Local mode falls back to a temporary directory. On a cluster it must be configured explicitly,
    because executors cannot access each other's local disks.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique scratch directory under the shared directory.

    It is deleted when the application or an enclosing :func:`materialize_steps` call ends.
    """
    path = _unique_scratch_path(spark, label)
    Location(spark, path).create_temporary()
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads the copy.

    This truncates the lineage, lets multiple consumers reuse one computation, and gives the
    optimizer accurate size statistics.
    """
    return _materialize_in_folder(create_scratch_folder(rows.sparkSession, label), rows)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate scratch tables.

    Cleanup also runs on failure. Only the returned DataFrame is safe to use afterwards. Calls may
    be nested: an inner call's result is a scratch table of the outer call.
    """
    result_dir = create_scratch_folder(spark, label)
    work_dir = _unique_scratch_path(spark, "work")
    with Location(spark, work_dir).created_briefly():
        token = _work_folder.set(work_dir)
        try:
            return _materialize_in_folder(result_dir, build_df())
        finally:
            _work_folder.reset(token)


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the block exits."""
    scratch_dir = _unique_scratch_path(rows.sparkSession, label)
    with Location(rows.sparkSession, scratch_dir).created_briefly():
        yield _materialize_in_folder(scratch_dir, rows)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as each write in the block finishes.

    This limits a multi-step job's peak disk usage to that of its largest step.
    """
    return default_settings(spark, _SHUFFLE_CLEANUP_CONF)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _unique_scratch_path(spark: SparkSession, label: str) -> str:
    parent_dir = _work_folder.get() or get_shared_folder(spark).rstrip("/")
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


def _materialize_in_folder(scratch_dir: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{scratch_dir}/rows"
    with shuffle_cleanup(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
