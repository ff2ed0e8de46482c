"""Video streams produce the same results regardless of batching, arrival order or restarts."""

import os
from datetime import date

import pytest

from tallyhouse.plans.video.jobs import ingest_video_batches
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.serving import embedded_store
from tallyhouse.sources.tables import VIDEO_SNAPSHOTS
from tallyhouse.streaming import video as streams
from tests.samples import write_poll, video
from tests.support import (
    assert_rows,
    get_file_mtimes,
    utc_timestamp,
    stopped_at,
    append_table_rows,
    read_stored_records,
)


def at(time: str, day: int = 1):
    return utc_timestamp(f"2020-01-{day:02d}T{time}")


def year(year_number: int):
    return utc_timestamp(f"{year_number}-06-01")


def make_snapshot(
    video_id: str, fetch_year: int, published_at, views: int | None
) -> dict:
    attributes = {"channel_id": "c", "view_count": views}
    return {
        "video_id": video_id,
        "fetched_at": year(fetch_year),
        "published_at": published_at,
        **attributes,
    }


# Video a gets a new publish date and a null view count; b has a duplicate and a late snapshot.
FIRST_BATCH = [
    make_snapshot("a", 2021, at("09:55", day=2), 5),
    make_snapshot("b", 2024, at("09:30"), 7),
]
SECOND_BATCH = [
    make_snapshot("a", 2025, at("09:59:59"), None),
    FIRST_BATCH[1],
    make_snapshot("b", 2020, at("09:25"), 1),
    make_snapshot("c", 2020, None, None),
]
EXPECTED_RESULTS = {
    streams.follow_daily_totals: [
        (date(2020, 1, 1), 2, 7, None, None),
        (None, 1, None, None, None),
    ],
    streams.follow_video_register: [
        ("a", year(2021), year(2025), 2, "c", None),
        ("b", year(2020), year(2024), 2, "c", 7),
        ("c", year(2020), year(2020), 1, "c", None),
    ],
    streams.follow_poll_windows: [
        (at("08:55"), at("09:30"), 1, 0, False),
        (at("09:25"), at("10:00"), 2, 1, False),
        (at("09:55"), at("10:30"), 1, 1, False),
        (at("09:25", day=2), at("10:00", day=2), 1, 0, False),
        (at("09:55", day=2), at("10:30", day=2), 1, 1, False),
    ],
}


def second_version_is_stored(table: MergeTable, *_) -> bool:
    return table.last_version() == 1


@pytest.mark.parametrize("follow", EXPECTED_RESULTS)
def test_crashes_before_and_after_commit_cause_no_data_loss_or_duplicates(
    spark, folders, follow
):
    append_table_rows(folders.cleaned, VIDEO_SNAPSHOTS, FIRST_BATCH)
    follow(spark, folders.cleaned, folders.output)
    append_table_rows(folders.cleaned, VIDEO_SNAPSHOTS, SECOND_BATCH)
    with stopped_at(Location, "write_text"):
        follow(spark, folders.cleaned, folders.output)
    with stopped_at(MergeTable, "_scan", second_version_is_stored):
        follow(spark, folders.cleaned, folders.output)
    assert_rows(
        follow(spark, folders.cleaned, folders.output), EXPECTED_RESULTS[follow]
    )


@pytest.mark.parametrize("follow", EXPECTED_RESULTS)
def test_result_is_independent_of_arrival_order(spark, folders, follow):
    for rows in (SECOND_BATCH, FIRST_BATCH):
        append_table_rows(folders.cleaned, VIDEO_SNAPSHOTS, rows)
    assert_rows(
        follow(spark, folders.cleaned, folders.output, files_per_batch=1),
        EXPECTED_RESULTS[follow],
    )


def test_polls_with_same_timestamp_are_deduplicated_to_last_item(spark, folders):
    for batch_id, view_counts in ((2, [7, 9]), (3, [8, 5]), (1, [6])):
        poll_path = write_poll(
            folders.raw, batch_id, 5, [video("a", count) for count in view_counts]
        )
        ingest_video_batches(spark, str(poll_path), folders.cleaned)
        register_df = streams.follow_video_register(
            spark, folders.cleaned, folders.output
        )
    assert_rows(register_df.select("fetch_count", "view_count"), [(1, 5)])


def test_register_state_store_excludes_metrics(spark, folders):
    append_table_rows(folders.cleaned, VIDEO_SNAPSHOTS, FIRST_BATCH + SECOND_BATCH)
    streams.follow_video_register(spark, folders.cleaned, folders.output)
    state_df = spark.read.format("statestore").load(
        f"{folders.output}/video_register/_checkpoint"
    )
    assert state_df.select("key.*").columns == ["video_id", "fetched_at"]
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"timestamp"}


def test_register_deduplicates_snapshots_with_missing_id_timestamp_or_metrics(
    spark, folders
):
    null_timestamp = {"fetched_at": None}
    rows = [
        make_snapshot(None, 2020, None, 1),
        make_snapshot(None, 2021, None, 2),
        make_snapshot("", 2020, None, 3),
    ]
    rows += [
        make_snapshot("a", 2020, None, 4) | null_timestamp,
        make_snapshot("b", 2020, None, 5) | null_timestamp,
    ]
    rows += [make_snapshot("b", 2020, None, None) | {"channel_id": None}]
    for batch in (rows * 2, [], rows):
        append_table_rows(folders.cleaned, VIDEO_SNAPSHOTS, batch)
    assert_rows(
        streams.follow_video_register(
            spark, folders.cleaned, folders.output, files_per_batch=1
        ),
        [
            (None, year(2020), year(2021), 2, "c", 2),
            ("", year(2020), year(2020), 1, "c", 3),
            ("a", None, None, 1, "c", 4),
            ("b", year(2020), year(2020), 2, None, None),
        ],
    )


def test_each_poll_is_processed_exactly_once(spark, folders):
    def run_stream(store=None):
        return streams.follow_video_batches(
            spark, folders.raw, folders.output, 1, store
        )

    assert_rows(run_stream(), [])
    write_poll(folders.raw, 1, 5, [video("a", 1, "old"), video("b", 2)])
    write_poll(folders.raw, 2, 6, [])
    assert_rows(run_stream(), [("old", "OLD", 1, 1, 0, 0), ("c", "C", 1, 2, 0, 0)])

    write_poll(folders.raw, 3, 7, [video("a", 10)])
    with stopped_at(Lake, "overwrite"):
        run_stream()
    late_poll_path = write_poll(folders.raw, 4, 1, [video("b", 99, "late")])
    os.utime(late_poll_path, (year(2020).timestamp(),) * 2)
    lake = Lake(spark, folders.output)
    expected = [("c", "C", 2, 12, 0, 0)]
    assert_rows(run_stream(), expected)
    assert_rows(spark.read.parquet(lake.path("channel_summary")), expected)
    assert len(read_stored_records(folders.output, VIDEO_SNAPSHOTS)) == 4
    rejected_df = lake.read_report("video_stream", "rejected_batches")
    assert_rows(rejected_df.select("batch_id", "verdict"), [(2, "empty")])

    mtimes_before = get_file_mtimes(folders.output)
    store = embedded_store(spark)
    run_stream(store)
    assert_rows(store.read("channel_summary"), expected)
    assert get_file_mtimes(folders.output) == mtimes_before


def test_stream_handles_nonstandard_filenames_and_zero_byte_files(spark, folders):
    write_poll(folders.raw, 1, 5, [video("a", 3)]).rename(
        f"{folders.raw}/raw_20251229_010005.json"
    )
    write_poll(folders.raw, 2, 6, "")
    summary_df = streams.follow_video_batches(spark, folders.raw, folders.output)
    assert_rows(summary_df, [("c", "C", 1, 3, 0, 0)])
    rejected_df = Lake(spark, folders.output).read_report(
        "video_stream", "rejected_batches"
    )
    assert_rows(rejected_df.select("batch_id", "verdict"), [(2, "unreadable")])
