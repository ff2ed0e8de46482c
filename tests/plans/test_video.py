"""Tests for video jobs on synthetic API polls, and for estimate accuracy on the sample tables."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, dayofmonth, when

from tallyhouse.functions.times import utc_date
from tallyhouse.plans.video import batches, current, jobs, likes, queries, reach
from tallyhouse.plans.video.metrics import current_videos
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.jdbc import JdbcStore
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.raw import read_video_batches
from tallyhouse.sources.serving import embedded_store
from tallyhouse.sources.tables import VIDEO_SNAPSHOTS
from tests.samples import write_poll, video
from tests.support import (
    assert_rows,
    utc_timestamp,
    collect_records,
    settings,
    stopped_at,
    append_table_rows,
    read_stored_records,
    collect_tuples,
)


def make_snapshot(video_id: str, hour: int, views: int) -> dict:
    """Build a cleaned-layer snapshot row fetched on the same day as the synthetic polls."""
    return {
        "video_id": video_id,
        "channel_id": "c",
        "channel_title": "C",
        "view_count": views,
        "fetched_at": utc_timestamp(f"2025-12-29T{hour:02d}:00"),
    }


def read_latest_snapshots(data_dir: str) -> list[dict]:
    snapshots = sorted(
        read_stored_records(data_dir, VIDEO_SNAPSHOTS),
        key=lambda row: row["fetched_at"],
    )
    return list({row["video_id"]: row for row in snapshots}.values())


def test_invalid_batches_are_reported_and_not_ingested(spark, folders):
    write_poll(folders.raw, 1, 1, [video("a", " 7 ", likeCount=-2), video("a", "many")])
    write_poll(folders.raw, 2, 2, '{"items": [{"id": "cut off')
    write_poll(folders.raw, 3, 3, '{"error": {"code": 403}}')
    write_poll(folders.raw, 4, 4, [video("b"), video(None, "-1")])
    write_poll(folders.raw, 5, 5, [video("c"), video("d", -1)])

    videos_df = jobs.ingest_video_batches(spark, folders.raw, folders.cleaned)
    midnight = utc_timestamp("2025-12-29T00:00")
    assert_rows(
        videos_df.select("video_id", "published_at", "view_count", "like_count"),
        [("a", midnight, 7, -2), ("a", midnight, None, None)],
    )
    rejected_df = Lake(spark, folders.cleaned).read_report(
        "video_snapshots", "rejected_batches"
    )
    assert_rows(
        rejected_df.drop("file"),
        [
            (2, 0, 0, 0, "unreadable"),
            (3, 0, 0, 0, "empty"),
            (4, 2, 1, 1, "null_id"),
            (5, 2, 0, 1, "negative_views"),
        ],
    )


def test_strict_mode_raises_on_invalid_batch_without_appending(spark, folders):
    write_poll(folders.raw, 1, 1, [video("a")])
    write_poll(folders.raw, 2, 2, [])
    with pytest.raises(jobs.RejectedBatchError, match="batch 2 was rejected: empty"):
        jobs.ingest_video_batches(spark, folders.raw, folders.cleaned, strict=True)
    assert not Lake(spark, folders.cleaned).has(VIDEO_SNAPSHOTS)


def test_zero_byte_file_is_reported_and_raises_in_strict_mode(spark, folders):
    write_poll(folders.raw, 1, 1, [video("a")]).rename(f"{folders.raw}/any name.json")
    empty_path = write_poll(folders.raw, 2, 2, "")
    assert jobs.ingest_video_batches(spark, folders.raw, folders.cleaned).count() == 1
    rejected_df = Lake(spark, folders.cleaned).read_report(
        "video_snapshots", "rejected_batches"
    )
    assert_rows(rejected_df, [(2, 0, 0, 0, "unreadable", f"file:{empty_path}")])
    with pytest.raises(jobs.RejectedBatchError, match=empty_path.name):
        jobs.ingest_video_batches(spark, folders.raw, folders.cleaned, strict=True)


def test_incremental_run_reads_only_new_and_modified_files(spark, folders):
    def ingest() -> tuple[list, list]:
        videos_df = jobs.ingest_video_batches(spark, folders.raw, folders.cleaned)
        rejected_df = Lake(spark, folders.cleaned).read_report(
            "video_snapshots", "rejected_batches"
        )
        return sorted(collect_tuples(videos_df.select("video_id"))), collect_tuples(
            rejected_df.select("batch_id")
        )

    for batch_id, items in enumerate(
        [[video("a", padding="x" * 5000)], "cut off" * 1000]
    ):
        os.utime(write_poll(folders.raw, batch_id, 1, items), (batch_id, batch_id))
    assert ingest() == ([("a",)], [(1,)])
    # The first two files exceed this limit, so re-reading either would fail the job.
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert ingest() == ([("a",)], [(1,)])
        write_poll(folders.raw, 2, 2, [video("b")])
        assert ingest() == ([("a",), ("b",)], [(1,)])
        write_poll(folders.raw, 1, 1, [video("c")])
        assert ingest() == ([("a",), ("b",), ("c",)], [])


def test_metrics_job_reports_input_and_output_row_counts(spark, folders):
    append_table_rows(
        folders.cleaned,
        VIDEO_SNAPSHOTS,
        [make_snapshot("a", hour, 1) for hour in (1, 2, 2)],
    )
    jobs.publish_video_metrics(spark, folders.cleaned, folders.output)
    counts_df = Lake(spark, folders.output).read_report("video_metrics", "rows")
    assert_rows(counts_df, [("read", 3), ("written", 1)])


@pytest.mark.parametrize(
    "step",
    [(Lake, "append_missing"), (Lake, "overwrite"), (JdbcStore, "overwrite")],
    ids=["append", "publish", "serve"],
)
def test_interrupted_refresh_recovers_on_rerun(spark, folders, step):
    append_table_rows(
        folders.cleaned,
        VIDEO_SNAPSHOTS,
        [make_snapshot("tied", 5, 1), make_snapshot("newer", 9, 200)],
    )
    write_poll(
        folders.raw,
        1,
        5,
        [video("tied", 2), video("newer", 100), video("new", 7, None)],
    )
    write_poll(folders.raw, 2, 5, [video("tied", 4), video("tied", 3)])
    store = embedded_store(spark)

    with stopped_at(*step):
        jobs.refresh_channels(
            spark, folders.raw, folders.cleaned, folders.output, store
        )
    summary_df = jobs.refresh_channels(
        spark, folders.raw, folders.cleaned, folders.output, store
    )

    expected = [("c", "C", 2, 203, 0, 0), (None, None, 1, 7, 0, 0)]
    assert_rows(summary_df, expected)
    assert_rows(store.read("channel_summary"), expected)
    assert len(read_stored_records(folders.cleaned, VIDEO_SNAPSHOTS)) == 7


def test_merge_applies_only_strictly_newer_snapshots(spark, folders):
    def merge():
        merged_df = jobs.merge_video_batches(
            spark, folders.raw, folders.cleaned, folders.output
        )
        return merged_df.select("video_id", "view_count", "action")

    append_table_rows(
        folders.cleaned,
        VIDEO_SNAPSHOTS,
        [make_snapshot(video_id, 5, 1) for video_id in "abc"],
    )
    write_poll(folders.raw, 1, 6, [video("a", None), video("d", 2)])
    write_poll(folders.raw, 2, 5, [video("b", 2)])
    unchanged = [("b", 1, "stale"), ("c", 1, "untouched")]
    assert_rows(merge(), [("a", None, "updated"), ("d", 2, "inserted"), *unchanged])
    assert_rows(merge(), [("a", None, "stale"), ("d", 2, "stale"), *unchanged])

    write_poll(folders.raw, 3, 7, [video("c", 9)])
    with stopped_at(Location, "write_text"):
        merge()
    stored_df = current.open_current_video_table(spark, folders.output).read()
    assert_rows(
        stored_df.select("video_id", "view_count"), zip("abcd", [None, 1, 1, 2])
    )


def test_only_successful_polls_cover_their_lookback_window(spark, folders):
    for hour, items in {
        1: [],
        2: '{"error": {}}',
        3: [video(str(n)) for n in range(50)],
    }.items():
        write_poll(folders.raw, 9 - hour, hour, items)
    polls_df = read_video_batches(spark, folders.raw)
    gap_start = utc_timestamp("2025-12-29T01:00")
    gap_end = utc_timestamp("2025-12-29T02:25")
    assert_rows(batches.find_feed_gaps(polls_df), [(1, gap_start, gap_end, 85 * 60)])
    health_df = batches.summarize_feed_health(batches.validate_batches(polls_df))
    assert_rows(health_df, [(1, gap_start.date(), 3, 2, 1, 50, 50)])


def test_approx_reach_is_within_five_percent_of_exact_counts(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in read_stored_records(data_dir, VIDEO_SNAPSHOTS):
        for period_format in ("%Y-%m", "%Y", "all") if row["published_at"] else ():
            rows_by_period[row["published_at"].strftime(period_format)].append(row)

    estimates = collect_records(queries.approx_monthly_reach(spark, data_dir))
    assert sorted(estimate["period"] for estimate in estimates) == sorted(
        rows_by_period
    )
    for estimate in estimates:
        rows = rows_by_period[estimate["period"]]
        assert estimate["row_count"] == len(rows)
        for metric, column in {
            "approx_videos": "video_id",
            "approx_channels": "channel_id",
        }.items():
            exact_count = len({row[column] for row in rows} - {None})
            assert estimate[metric] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    views_by_month = defaultdict(list)
    for row in read_latest_snapshots(data_dir):
        if row["published_at"] and row["view_count"] is not None:
            views_by_month[row["published_at"].date().replace(day=1)].append(
                row["view_count"]
            )

    estimates = collect_tuples(queries.approx_view_quantiles(spark, data_dir))
    assert len(estimates) == len(views_by_month)
    for month, count, *quantiles in estimates:
        views = sorted(views_by_month[month])
        assert count == len(views)
        for prob, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((prob - 0.005) * count)
            max_rank = math.ceil((prob + 0.005) * count)
            assert value in views[max(min_rank - 1, 0) : max_rank]


def test_sketches_stay_accurate_at_high_cardinality(spark):
    snapshots_df = spark.range(1, 200_001).selectExpr(
        "string(id) AS video_id",
        "string(NULL) AS channel_id",
        "timestamp_seconds(0) AS published_at",
        "timestamp_seconds(0) AS fetched_at",
        "id AS view_count",
    )
    [(_, _, *quantiles)] = collect_tuples(reach.estimate_view_quantiles(snapshots_df))
    assert quantiles == pytest.approx([100_000, 180_000, 198_000], abs=1000)
    for _, *counts in collect_tuples(reach.estimate_distinct_reach(snapshots_df)):
        assert counts == pytest.approx([200_000, 200_000, 0], rel=0.05)


def test_like_model_outperforms_global_like_rate_baseline(spark, data_dir, folders):
    viewed_rows = [
        row for row in read_latest_snapshots(data_dir) if (row["view_count"] or 0) > 0
    ]
    dated_rows = [row for row in viewed_rows if row["published_at"]]
    held_out_ids = {
        row["video_id"] for row in dated_rows if row["published_at"].day % 5 == 0
    }
    unlabeled_ids = {
        row["video_id"] for row in viewed_rows if row["like_count"] is None
    }
    labeled_rows = [
        row
        for row in viewed_rows
        if row["video_id"] not in unlabeled_ids and row["like_count"] >= 0
    ]
    train_rows = [row for row in labeled_rows if row["video_id"] not in held_out_ids]
    test_rows = [row for row in labeled_rows if row["video_id"] in held_out_ids]
    like_rate = sum(row["like_count"] for row in train_rows) / sum(
        row["view_count"] for row in train_rows
    )

    def compute_rmsle(predict) -> float:
        residuals = [
            math.log1p(predict(row)) - math.log1p(row["like_count"])
            for row in test_rows
        ]
        return math.hypot(*residuals) / math.sqrt(len(residuals))

    estimates_df = jobs.publish_like_estimates(spark, data_dir, folders.output)
    predictions = dict(
        collect_tuples(estimates_df.select("video_id", "predicted_likes"))
    )
    assert set(predictions) == held_out_ids | unlabeled_ids
    assert all(0 <= value < math.inf for value in predictions.values())
    model_rmsle = compute_rmsle(lambda row: predictions[row["video_id"]])
    baseline_rmsle = compute_rmsle(lambda row: row["view_count"] * like_rate)
    assert model_rmsle <= 0.9 * baseline_rmsle
    report_df = Lake(spark, folders.output).read_report(
        "like_estimates", "held_out_error"
    )
    assert_rows(report_df, [(len(test_rows), model_rmsle, baseline_rmsle)])


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir):
    videos_df = current_videos(read_table(spark, data_dir, VIDEO_SNAPSHOTS))
    is_held_out = dayofmonth(utc_date("published_at")) % 5 == 0
    perturbed_df = videos_df.withColumn(
        "like_count", when(is_held_out, 10**9).otherwise(col("like_count"))
    )
    original_predictions_df, perturbed_predictions_df = (
        likes.predict_likes(df).select("video_id", "predicted_likes")
        for df in (videos_df, perturbed_df)
    )
    assert_rows(original_predictions_df, collect_tuples(perturbed_predictions_df))
