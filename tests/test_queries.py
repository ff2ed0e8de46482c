"""Check that queries match their reference SQL and handle empty tables."""

from __future__ import annotations

from importlib import import_module

import pytest

from tallyhouse.cli import QUERIES
from tests.support import assert_matches_sql, get_physical_plan, collect_tuples


def get_query_sql(name: str) -> str | None:
    """Return a query's reference SQL from its package's ``sql`` module, or None if it has none."""
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), f"{name.upper()}_SQL", None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]

# Expected sort keys per report; a "-" prefix means descending. Nulls sort as the lowest value.
SORT_ORDERS = {
    "daily_video_metrics": ["published_date"],
    "party_mean_share": ["wahljahr", "-avg_vote_share"],
    "party_share_change": ["-change_pp"],
    "party_rank_change": ["rank_2022"],
    "party_top_districts": ["wahljahr", "partei", "rang"],
    "district_swing_classes": ["-change_pp"],
    "turnout_balance_residuals": ["-row_count"],
    "activity_monthly_change": ["month_start"],
    "activity_moving_average": ["month_start"],
    "top_parliament_months": ["-activity_count", "month_start"],
    "top_video_months": ["-video_count", "month_start"],
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, random_dir, empty_dir, name):
    assert_matches_sql(
        spark, QUERIES[name], get_query_sql(name), [data_dir, random_dir, empty_dir]
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    expected_count = 6 if name == "serving_table_description" else 0
    assert QUERIES[name](spark, empty_dir).count() == expected_count


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_report_has_expected_sort_order(spark, data_dir, name):
    report_df = QUERIES[name](spark, data_dir)
    actual = expected = collect_tuples(report_df)
    for key in reversed(SORT_ORDERS[name]):
        idx = report_df.columns.index(key.removeprefix("-"))
        expected = sorted(
            expected, key=lambda r: (r[idx] is not None, r[idx]), reverse=key[0] == "-"
        )
    assert actual == expected


@pytest.mark.parametrize(
    ("name", "present", "absent"),
    [
        ("federal_turnout_pivot", "EqualTo(gruppenart,System-Gruppe)", "vorpanzahl"),
        ("district_swing_classes", "EqualTo(wahljahr,2017)", "wahlbeteiligung_pct"),
        ("largest_city_areas", "TakeOrderedAndProject", "partei"),
        ("party_top_districts", "row_number(), 3, Partial", "wahlbeteiligung_pct"),
        ("top_video_months", "partial_max_by", "channel_title"),
    ],
)
def test_plan_reduces_rows_early_and_prunes_unused_columns(
    spark, data_dir, name, present, absent
):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert present in plan and absent not in plan
