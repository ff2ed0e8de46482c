"""Spark session setup with the recommended configuration for these jobs.

These settings never affect results, so the jobs also run on any other session.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Concurrent writers let a task skip the sort when it writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# These cannot be changed after the session starts. DataFrame debugging captures the call site of
# every column expression, which makes building wide plans slow.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Data expands to several times its on-disk size when decoded and should still fit in one task.
_STORED_BYTES_PER_PARTITION = 128 * 2**20
_FEWEST_PARTITIONS = 200
_MOST_PARTITIONS = 200_000

# Number of active contexts using each default, keyed by session and setting.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` and ``spark-submit`` options override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def compute_shuffle_settings(input_bytes: int) -> dict[str, str]:
    """Derive the shuffle partition count from the on-disk input size.

    Adaptive execution coalesces small partitions but never splits those of an aggregation, so the
    count errs on the high side.
    """
    target_partitions = input_bytes // _STORED_BYTES_PER_PARTITION
    num_partitions = min(max(target_partitions, _FEWEST_PARTITIONS), _MOST_PARTITIONS)
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads; a setting is unset when the last one using it exits.
    """
    with _settings_lock:
        applied_keys = apply_default_settings(spark, settings)
        acquired_keys = [
            key
            for key in settings
            if key in applied_keys or (spark, key) in _setting_ref_counts
        ]
        _setting_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any ``settings`` that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
