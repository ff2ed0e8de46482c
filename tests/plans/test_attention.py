"""Tests for the monthly activity series and party mentions in video titles, on synthetic data."""

from datetime import date

from tallyhouse.plans.attention import jobs, mentions, series
from tallyhouse.sources.serving import embedded_store
from tallyhouse.sources.tables import ACTIVITIES, FEDERAL_RESULTS, VIDEO_SNAPSHOTS
from tests.support import (
    assert_rows,
    utc_timestamp,
    append_table_rows,
    make_table_df,
    collect_tuples,
)

JANUARY = date(2021, 1, 1)
APRIL = date(2021, 4, 1)


def make_snapshot(video_id: str, published_at: str, title: str | None = None) -> dict:
    timestamps = {
        "published_at": utc_timestamp(published_at),
        "fetched_at": utc_timestamp("2022-01-01"),
    }
    return {"video_id": video_id, "title": title, **timestamps}


def test_loaded_series_preserves_nulls_and_supports_trend_analysis(spark, folders):
    partition = {"folder_year": 2021, "folder_month": 6}
    dates = {"1": JANUARY, "2": APRIL, "3": APRIL, "4": APRIL, "5": None}
    append_table_rows(
        folders.cleaned,
        ACTIVITIES,
        [{"id": n, "datum": dates[n], **partition} for n in dates],
    )
    append_table_rows(
        folders.cleaned, VIDEO_SNAPSHOTS, [make_snapshot("a", "2021-04-01T00:00")]
    )
    jobs.export_activity_series(spark, folders.cleaned, folders.output)
    export_path = f"{folders.output}/political_activity_series.csv"
    store = embedded_store(spark)
    jobs.load_series_export(spark, export_path, store)
    series_df = jobs.load_series_export(spark, export_path, store)

    counts_df = series_df.select(
        "month_start", "activity_count", "video_count", "total_views"
    )
    assert_rows(counts_df, [(JANUARY, 1, 0, None), (APRIL, 3, 1, None)])
    expected_changes = [
        (JANUARY, 50.0, None, 0.0, None),
        (APRIL, 150.0, 100.0, 200.0, 200.0),
    ]
    assert collect_tuples(series.monthly_change(series_df)) == expected_changes
    expected_averages = [
        (JANUARY, 50.0, 50.0, 0.0, 0.0),
        (APRIL, 150.0, 100.0, 200.0, 100.0),
    ]
    assert collect_tuples(series.moving_average(series_df)) == expected_averages


def test_campaign_window_spans_ninety_days_to_one_day_before_election(spark):
    national_fields = {
        "election_year": 2021,
        "gebietsart": "Bund",
        "gruppenart": "Partei",
        "stimme": 2,
    }
    election_dates = {
        "Neue Furt": "26.09.2021",
        "Furt": "31.09.2021",
        "–": "26.09.2021",
    }
    party_rows = [
        national_fields | {"gruppenname": party, "wahltag": day}
        for party, day in election_dates.items()
    ]
    timestamps = [
        "2021-06-27T23:59",
        "2021-06-28T00:00",
        "2021-09-25T23:59",
        "2021-09-26T00:00",
    ]
    video_rows = [make_snapshot(ts, ts, "NEUE-Furt, neue Furt!") for ts in timestamps]
    attention_df = mentions.party_attention(
        make_table_df(spark, FEDERAL_RESULTS, party_rows),
        make_table_df(spark, VIDEO_SNAPSHOTS, video_rows),
    )
    counts_df = attention_df.select("partei", "video_count")
    assert_rows(counts_df, [("Neue Furt", 2), ("Furt", 0), ("–", 0)])
