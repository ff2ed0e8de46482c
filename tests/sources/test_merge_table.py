from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.tables import Table
from tests.support import (
    assert_rows,
    get_file_mtimes,
    make_df,
    stopped_at,
    collect_tuples,
)

COUNTS = Table("counts", {"key": "string", "n": "bigint"})


@pytest.fixture
def table(spark, tmp_path) -> MergeTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergeTable(
        spark, str(tmp_path), COUNTS, ["key"], sum_by_key, compact_after=2
    )


def add(table: MergeTable, version: int, *rows: tuple) -> None:
    table.upsert(make_df(table.spark, COUNTS.ddl, rows), version)


def test_new_table_is_empty(table):
    assert table.last_version() is None
    assert_rows(table.read(), [])


def test_upsert_is_idempotent_on_replay_and_rejects_older_versions(table):
    for version in (0, 1, 1):
        add(table, version, ("a", 1))
    assert_rows(table.read(), [("a", 2)])
    with pytest.raises(ValueError, match="beyond"):
        add(table, 0, ("a", 1))


def test_failure_before_commit_preserves_previous_version(table):
    add(table, 0, ("a", 1))
    with stopped_at(Location, "write_text"):
        add(table, 1, ("a", 10))
    assert_rows(table.read(), [("a", 1)])
    add(table, 1, ("a", 10))
    assert_rows(table.read(), [("a", 11)])


def test_compaction_preserves_rows_and_files_needed_for_replay(table):
    for version in (0, 1, 2, 2):
        add(table, version, ("a", 1))
    assert_rows(table.unmerged(before=2), [("a", 1), ("a", 1)])
    assert table.superseded() == []

    add(table, 3, ("b", 5))
    assert_rows(table.read(), [("a", 3), ("b", 5)])
    superseded_paths = table.superseded()
    assert len(superseded_paths) == 3
    assert not any(
        path in file for path in superseded_paths for file in table.read().inputFiles()
    )


def test_upsert_into_snapshot_affects_only_incoming_keys(spark, table):
    table.replace(
        make_df(spark, COUNTS.ddl, [("a", 1), ("b", 2), (None, 3)]), version=0
    )
    assert_rows(table.read(), [("a", 1), ("b", 2), (None, 3)])
    add(table, 1, ("b", 10), (None, 20), ("c", 30))
    assert_rows(table.read(), [("a", 1), ("b", 12), (None, 23), ("c", 30)])


def test_lookups_and_compactions_prune_buckets_by_key(spark, table, tmp_path):
    rows = [(str(n), 1) for n in range(100)]
    table.replace(
        make_df(spark, COUNTS.ddl, rows),
        version=0,
        expected_bytes=7 * table.bucket_bytes,
    )
    assert len(table.unmerged(before=1).inputFiles()) == 8
    pruned_df = table.unmerged(before=1, near=make_df(spark, "key string", [["7"]]))
    assert len(pruned_df.inputFiles()) == 1 and ("7", 1) in collect_tuples(pruned_df)

    for version in range(1, 6):
        add(table, version, ("7", 10))
    assert len(get_file_mtimes(tmp_path / "counts" / "000000000004-snapshot")) == 1
    assert_rows(table.read(), [(key, 51 if key == "7" else 1) for key, _ in rows])
    active_files = table.read().inputFiles()
    assert not any(path in file for path in table.superseded() for file in active_files)


def test_table_is_rebucketed_when_bucket_size_is_exceeded(table):
    small_bucket_table = replace(table, bucket_bytes=1000)
    rows = [(str(n), 1) for n in range(100)]
    for version in range(3):
        add(small_bucket_table, version, *rows)
    assert (
        len(
            {
                file.split("/")[-2]
                for file in small_bucket_table.unmerged(before=3).inputFiles()
            }
        )
        > 2
    )
    assert_rows(small_bucket_table.read(), [(key, 3) for key, _ in rows])
