"""Tests for federal results, using synthetic rows for edge cases missing from the sample tables."""

from tallyhouse.plans.federal import checks, jobs, regions
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.tables import FEDERAL_RESULTS
from tests.support import assert_rows, append_table_rows, make_table_df


def votes(district: int, party: str, count: int, **other) -> dict:
    area_fields = {"gebietsart": "Wahlkreis", "gebietsnummer": district}
    parent_fields = {"ueggebietsart": "LAND", "ueggebietsnummer": 1}
    vote_fields = {
        "gruppenart": "Partei",
        "gruppenname": party,
        "stimme": 2,
        "anzahl": count,
    }
    return {"election_year": 2021} | area_fields | parent_fields | vote_fields | other


def test_party_exactly_at_threshold_qualifies_for_seats(spark):
    rows = [
        votes(1, "A", 900),
        votes(1, "A", 901),
        votes(1, "B", 50),
        votes(2, "C", 49),
    ]
    seats_df = regions.seats(make_table_df(spark, FEDERAL_RESULTS, rows), 10, 5)
    assert_rows(seats_df.select("partei", "seats"), [("A", 19), ("B", 1), ("C", 0)])


def test_reconciles_rollups_with_recounted_districts(spark):
    state_fields = {"gebietsart": "Land", "ueggebietsart": None}
    rows = [
        *[
            votes(1, "A", 5),
            votes(1, "A", 6),
            votes(2, "A", 4),
            votes(1, "A", 10, **state_fields),
        ],
        *[
            votes(1, "B", 5),
            votes(1, "B", 7, **state_fields),
            votes(1, "C", 3, **state_fields),
        ],
    ]
    mismatches_df = checks.reconcile_rollups(
        make_table_df(spark, FEDERAL_RESULTS, rows)
    )
    actual_df = mismatches_df.select("gruppenname", "child_count", "difference")
    assert_rows(actual_df, [("B", 1, 2), ("C", 0, 3)])


def test_declared_winner_must_lead_or_tie(spark):
    races = {1: (5, 5, "B"), 2: (6, 5, "B"), 3: (5, 5, None)}
    rows = [
        votes(district, party, count, stimme=1, gewaehlt=declared_winner)
        for district, (*counts, declared_winner) in races.items()
        for party, count in zip("AB", counts)
    ]
    winners_df = checks.check_declared_winners(
        make_table_df(spark, FEDERAL_RESULTS, rows)
    )
    actual_df = winners_df.select("gebietsnummer", "leader", "confirmed")
    assert_rows(actual_df, [(1, "B", True), (2, "A", False), (3, "A", None)])


def test_national_rows_with_duplicate_keys_are_published_and_reported(spark, folders):
    national_fields = {"gebietsart": "Bund"}
    rows = [
        votes(99, "A", 5, **national_fields),
        votes(99, "A", 6, **national_fields),
        votes(1, "A", 5),
    ]
    append_table_rows(
        folders.cleaned,
        FEDERAL_RESULTS,
        [*rows, votes(99, "B", 1, stimme=None, **national_fields)],
    )
    summary_df = jobs.publish_federal_summary(spark, folders.cleaned, folders.output)
    assert_rows(summary_df.select("wahlvorschlag", "stimmen"), [("A", 5), ("A", 6)])
    duplicate_keys_df = Lake(spark, folders.output).read_report(
        "federal_summary", "repeated_keys"
    )
    assert_rows(duplicate_keys_df, [(2021, 2, "A", 2)])


def test_restated_counts_are_compared_with_immediately_preceding_election(spark):
    rows = [
        votes(1, "steady", 10, election_year=2017),
        votes(1, "steady", 20, election_year=2021, vorpanzahl=10),
        votes(1, "steady", 30, election_year=2025, vorpanzahl=23),
        votes(1, "skips one", 5, election_year=2017),
        votes(1, "skips one", 6, election_year=2025, vorpanzahl=1),
    ]
    restated_df = checks.find_restated_counts(
        make_table_df(spark, FEDERAL_RESULTS, rows)
    )
    assert_rows(restated_df, [(2025, "Wahlkreis", 1, "steady", 2, 2021, 20, 23, 3)])


def test_reports_duplicates_and_coverage_for_standardized_table(spark, folders):
    append_table_rows(
        folders.cleaned, FEDERAL_RESULTS, [votes(1, party, 5) for party in "AAB"]
    )
    jobs.publish_federal_results(spark, folders.cleaned, folders.output)
    lake = Lake(spark, folders.output)
    assert_rows(lake.read_report("federal_standard", "duplicates"), [(3, 2, 1)])
    coverage_df = lake.read_report("federal_standard", "coverage").drop("stimmenart")
    assert_rows(coverage_df, [(2021, "Wahlkreis", 3)])
