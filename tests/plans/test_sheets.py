"""Test the state sheet jobs and analyses on a synthetic sheet with each type of data quality issue."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import partitioning
from tallyhouse.plans.shares.jobs import load_share_export
from tallyhouse.plans.sheets import audit, jobs, results
from tallyhouse.plans.sheets.layout import locate_headers
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.serving import SessionStore
from tallyhouse.sources.tables import STATE_SHEETS
from tests.samples import write_files_with_manifest
from tests.support import (
    assert_rows,
    get_file_mtimes,
    get_physical_plan,
    make_table_df,
    collect_tuples,
)

BODY = "\r\n".join(
    [
        "\ufeffEndergebnis",
        "Wahlleitung;",
        "Wahl;Wahlkreisnr.;Wahlkreisname;F2;D1;A;F1;B;D2",
        "L;01;Überholt;1;1;1;1;1;1",
        'L;01;"Nord; ""Mitte""";30; 7 ;80;10;40;7',
        " ",
        "L;2;;x;5;0;k. A.",
        "L;0;Land;30;13;80;10;40;7",
    ]
)
ELECTION = {"bundesland": "Beispielland", "wahljahr": 2022, "parties": ["Rot", "Blau"]}
SHEETS = [
    ({"sheet_id": 1, **ELECTION}, BODY),
    ({"sheet_id": 2, **ELECTION}, "Kein Kopf\n1;2"),
]
NORTH = 'Nord; "Mitte"'


@pytest.fixture(scope="module")
def located(spark):
    return locate_headers(
        make_table_df(
            spark, STATE_SHEETS, [fields | {"body": body} for fields, body in SHEETS]
        )
    )


def test_unpivots_each_line_by_party_and_vote_type(spark, folders):
    results_df = jobs.publish_sheet_results(
        spark, write_files_with_manifest(folders.raw, SHEETS), folders.output
    )
    district_votes = {
        ("01", "Überholt"): (1, 1, 1, 1),
        ("01", NORTH): (7, 7, 10, 30),
        ("2", None): (5, None, None, None),
        ("0", "Land"): (13, 7, 10, 30),
    }
    columns = [
        (vote_type, party)
        for vote_type in ("Erststimme", "Zweitstimme")
        for party in ("Rot", "Blau")
    ]
    assert_rows(
        results_df.select(
            "wahlkreisnr", "wahlkreisname", "stimmenart", "wahlvorschlag", "stimmen"
        ),
        [
            (*key, *column, n)
            for key in district_votes
            for column, n in zip(columns, district_votes[key])
        ],
    )
    lake = Lake(spark, folders.output)
    files = get_file_mtimes(lake.path("state_results"))
    assert all(
        file.startswith("bundesland=Beispielland/wahljahr=2022/") for file in files
    )
    missing_header_df = lake.read_report("state_results", "sheets_without_header")
    assert_rows(missing_header_df, [(2, "Beispielland", 2022)])
    vote_types_df = lake.read_report("state_results", "vote_kinds")
    assert_rows(vote_types_df, [("Erststimme", 8, 2), ("Zweitstimme", 8, 2)])
    assert_rows(lake.read_report("state_results", "duplicates"), [(16, 16, 0)])
    assert ("stimmen", 3, 16) in collect_tuples(
        lake.read_report("state_results", "nulls")
    )


def test_write_parallelism_scales_with_row_count(spark, folders, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 400, raising=False)
    n_sheets = 100 * spark.sparkContext.defaultParallelism
    sheets = [({"sheet_id": n, **ELECTION}, BODY) for n in range(n_sheets)]
    jobs.publish_sheet_results(
        spark, write_files_with_manifest(folders.raw, sheets), folders.output
    )
    lake = Lake(spark, folders.output)
    table_path = lake.path("state_results")
    rows_per_file = [
        pq.read_metadata(f"{table_path}/{file}").num_rows
        for file in get_file_mtimes(table_path)
    ]
    assert sum(rows_per_file) == 16 * n_sheets and max(rows_per_file) <= 800
    duplicates_df = lake.read_report("state_results", "duplicates")
    assert_rows(duplicates_df, [(16 * n_sheets, 16 * n_sheets, 0)])


def test_sheet_missing_from_manifest_is_reported_and_can_be_loaded_by_path(
    spark, folders
):
    raw_dir = write_files_with_manifest(folders.raw, SHEETS[:1])
    (unlisted_path := Path(raw_dir, "files", "forgotten.csv")).write_bytes(
        BODY.encode()
    )
    assert jobs.publish_sheet_results(spark, raw_dir, folders.output).count() == 16
    unlisted_df = Lake(spark, folders.output).read_report(
        "state_results", "unlisted_files"
    )
    assert_rows(unlisted_df, [("forgotten.csv",)])
    single_sheet_df = jobs.publish_sheet_results(
        spark, str(unlisted_path), folders.output, "Land", 2017, "Rot"
    )
    assert set(
        collect_tuples(single_sheet_df["bundesland", "wahljahr", "wahlvorschlag"])
    ) == {("Land", 2017, "Rot")}


def test_share_export_loads_into_serving_store(spark, folders):
    jobs.export_vote_shares(
        spark, write_files_with_manifest(folders.raw, SHEETS), folders.output
    )
    assert_rows(
        load_share_export(
            spark, f"{folders.output}/vote_shares.csv", SessionStore(spark)
        ),
        [
            (2022, "Rot", "01", NORTH, 25.0, 50.0),
            (2022, "Blau", "01", NORTH, 75.0, 50.0),
        ],
    )


def test_ties_break_by_list_order_and_sole_candidate_has_null_margin(located):
    assert_rows(
        results.winners(located).drop("sheet_id", "bundesland", "wahljahr"),
        [("01", "Rot", 7, "Blau", 0, True), ("2", "Rot", 5, None, None, False)],
    )


def test_reconciliation_detects_mismatched_total(located):
    mismatches_df = results.reconcile_totals(located).drop(
        "bundesland", "wahljahr", "list_no"
    )
    assert_rows(mismatches_df, [(1, "Erststimme", "Rot", 13, 12, 0, 1)])


def test_audit_counts_every_vote_cell(located):
    assert_rows(
        audit.cell_audit(located), [(1, 3, 4, 13, 1, 1, 1), (2, None, 0, 0, 0, 0, 0)]
    )


@pytest.mark.parametrize(
    "derive",
    [results.long_results, results.vote_shares, results.winners, audit.cell_audit],
)
def test_sheets_are_reshaped_without_a_shuffle(located, derive):
    assert "Exchange" not in get_physical_plan(derive(located))
