import pytest

from tallyhouse.sources.lake import Lake
from tallyhouse.sources.tables import Table
from tests.support import assert_rows, get_file_mtimes, make_df, settings

VOTES = Table(
    "votes", {"state": "string", "id": "string", "year": "int"}, ("state", "year")
)
LOG = Table("log", {"batch": "bigint", "item": "int"})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path))


def store(lake: Lake, rows: list[tuple]):
    return lake.overwrite(
        VOTES.name, make_df(lake.spark, VOTES.ddl, rows), VOTES.split_by
    )


def test_partition_columns_preserve_values_and_types(lake):
    rows = [
        (state, "007", 2022) for state in ("05", "a/b=c: 100%", "Thüringen ", "*", "")
    ]
    rows.append(("undated", "007", None))
    assert_rows(store(lake, rows), rows)
    assert lake.read(VOTES).dtypes == list(VOTES.columns.items())
    for row in rows:
        assert_rows(lake.read_partition(VOTES, (row[0], row[2])), [row])


def test_read_partition_scans_only_requested_partition(lake):
    store(lake, [("a", "1", 2017), ("a", "2", 2022)])
    assert all(
        "year=2022" in file
        for file in lake.read_partition(VOTES, ("a", 2022)).inputFiles()
    )
    assert_rows(lake.read_partition(VOTES, ("b", 2022)), [])


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, lake):
    store(lake, [("a", "1", 2017)])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert_rows(store(lake, [("b", "2", 2022)]), [("b", "2", 2022)])
    assert_rows(store(lake, []), [])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, lake, tmp_path
):
    store(lake, [("kept", "1", 2022), ("replaced", "2", 2022), ("emptied", "3", 2022)])
    original_mtimes = get_file_mtimes(tmp_path / "votes.parquet/state=kept")
    new_rows = [("replaced", str(n), 2022) for n in range(4, 9)]
    partitions = [("replaced", 2022), ("emptied", 2022), ("absent", 2022)]
    lake.replace_partitions(
        VOTES, make_df(spark, VOTES.ddl, new_rows), partitions, single_file=True
    )

    assert_rows(lake.read(VOTES), [("kept", "1", 2022), *new_rows])
    assert get_file_mtimes(tmp_path / "votes.parquet/state=kept") == original_mtimes
    assert len(get_file_mtimes(tmp_path / "votes.parquet/state=replaced")) == 1


def test_append_missing_completes_partial_batch_without_duplicates(spark, lake):
    batch = [(2, 0), (2, 1), (1, 0)]
    for rows in (batch[:1], batch, batch, []):
        lake.append_missing(LOG, make_df(spark, LOG.ddl, rows), ["batch", "item"])
    assert_rows(lake.read(LOG), batch)


def test_report_is_overwritten_on_each_run(spark, lake):
    for count in (1, 2):
        lake.report("votes", rows=make_df(spark, "row_count int", [[count]]))
    assert_rows(lake.read_report("votes", "rows"), [(2,)])


def test_empty_root_path_raises(spark):
    with pytest.raises(ValueError, match="folder"):
        Lake(spark, "")
