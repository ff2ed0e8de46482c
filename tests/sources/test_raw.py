import os

import pytest

from tallyhouse.sources import raw
from tallyhouse.sources.files import read_files
from tallyhouse.sources.resume import ResumableRun
from tests.samples import write_files_with_manifest, write_page, write_poll
from tests.support import assert_rows, utc_timestamp, collect_records


def test_parses_batch_metadata_from_file_name(spark, tmp_path):
    first_path = write_poll(tmp_path / "monday", 17, 9, "first\nfile")
    write_poll(tmp_path, 18, 10, "second")
    (tmp_path / "notes.txt").write_text("no poll")
    first_row = (17, 1, utc_timestamp("2025-12-29T09:00:00"), "first\nfile")
    second_row = (18, 1, utc_timestamp("2025-12-29T10:00:00"), "second")
    assert_rows(
        raw.read_video_batches(spark, str(tmp_path)).drop(*raw.FILE_METADATA_COLUMNS),
        [first_row, second_row],
    )
    assert_rows(
        raw.read_video_batches(spark, str(first_path)).drop(*raw.FILE_METADATA_COLUMNS),
        [first_row],
    )


def test_reads_batch_files_of_any_name_and_size(spark, tmp_path):
    mtime = utc_timestamp("2024-05-06T07:08")
    filename_timestamp = utc_timestamp("2025-12-29T01:00:05")
    polls = {
        "videos_20251229_010005.json": ("{}", filename_timestamp),
        "100% a+b ü.json": ("{}", mtime),
        "feed-x_batch-99999999999999999999_20251399T000000Z.json": (
            " " * 200_000,
            mtime,
        ),
        "no bytes+%.json": ("", None),
    }
    for name, (body, _) in polls.items():
        (tmp_path / name).write_text(body)
        os.utime(tmp_path / name, (mtime.timestamp(),) * 2)
    records = collect_records(raw.read_video_batches(spark, str(tmp_path)))
    assert (
        len(records)
        == len({row["batch_id"] for row in records if row["batch_id"] < 0})
        == 4
    )
    assert {
        r["file"].rpartition("/")[2]: (r["body"], r["fetched_at"]) for r in records
    } == polls


def test_small_files_are_coalesced_and_large_files_keep_separate_partitions(
    spark, tmp_path
):
    for index in range(1256):
        with (tmp_path / str(index)).open("wb") as sparse_file:
            sparse_file.truncate(120 << 20 if index < 256 else 10)
    num_partitions = (
        read_files(spark, str(tmp_path)).filter("size > 0").rdd.getNumPartitions()
    )
    assert 256 < num_partitions <= 256 + spark.sparkContext.defaultParallelism


def test_supports_unprefixed_month_partitions_and_arbitrary_page_names(spark, tmp_path):
    (page_dir := tmp_path / "year=2020" / "month=11" / "second try").mkdir(parents=True)
    (page_dir / "activities.json").write_text("page")
    for pages_df in (
        raw.read_activity_pages(spark, str(tmp_path)),
        raw.read_activity_pages_for_month(spark, str(tmp_path), 2020, 11),
    ):
        assert_rows(
            pages_df.select("folder_year", "folder_month", "body"), [(2020, 11, "page")]
        )


def test_reads_single_file_without_manifest_when_all_metadata_is_given(spark, tmp_path):
    (path := tmp_path / "results").write_text("content")
    sheets_df = raw.read_state_sheets(
        spark, str(path), "Beispielland", 2022, "Rot;Blau, neu"
    )
    assert_rows(
        sheets_df.drop("sheet_id"),
        [("Beispielland", 2022, ["Rot", "Blau, neu"], "content")],
    )
    archives_df = raw.read_city_archives(spark, str(path), "Beispielstadt", 2023)
    assert_rows(archives_df.drop("archive_id"), [(2023, "Beispielstadt", b"content")])
    with pytest.raises(ValueError, match="need all of"):
        raw.read_city_archives(spark, str(path), year=2023)


def test_missing_raw_path_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="missing"):
        raw.read_video_batches(spark, "")
    with pytest.raises(FileNotFoundError):
        raw.read_activity_pages_for_month(spark, str(tmp_path / "mistyped"), 2020, 1)


def test_reads_pages_for_requested_month_only(spark, tmp_path):
    write_page(tmp_path, 1, 3, "march")
    write_page(tmp_path, 2, 11, "november")
    march_df = raw.read_activity_pages_for_month(spark, str(tmp_path), 2020, 3)
    assert_rows(march_df.drop(*raw.FILE_METADATA_COLUMNS), [(1, 2020, 3, "march")])
    assert_rows(raw.read_activity_pages_for_month(spark, str(tmp_path), 2020, 4), [])


def test_missing_file_listed_in_manifest_is_read_as_empty(spark, tmp_path):
    contents = [b"bytes", b"", None]
    files = [
        ({"archive_id": n, "wahljahr": 2023, "stadt": "A"}, c)
        for n, c in enumerate(contents)
    ]
    archives_df = raw.read_city_archives(
        spark, write_files_with_manifest(tmp_path, files)
    )
    assert_rows(
        archives_df,
        [(0, 2023, "A", b"bytes"), (1, 2023, "A", b""), (2, 2023, "A", b"")],
    )


def test_step_reruns_only_when_raw_files_change(spark, tmp_path):
    builds = []

    def run_pipeline() -> None:
        pipeline = ResumableRun(spark, str(tmp_path / "raw"))
        pipeline.step([str(tmp_path / "table")], lambda: builds.append("built"))

    write_page(tmp_path / "raw", 1, 1, "page")
    run_pipeline()
    run_pipeline()
    assert len(builds) == 1
    write_page(tmp_path / "raw", 2, 1, "page")
    run_pipeline()
    assert len(builds) == 2
    write_page(tmp_path / "raw", 3, 1, "")
    run_pipeline()
    assert len(builds) == 3
