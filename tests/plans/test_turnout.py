"""Test turnout repairs and summaries on synthetic rows and sample rows with injected column shifts."""

import math
import random

from tallyhouse.plans.cities.jobs import publish_city_turnout
from tallyhouse.plans.turnout import checks, jobs, shifts
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.tables import AREA_TURNOUT, TURNOUT_MEASURES, TURNOUT_SOURCES
from tests.support import (
    assert_rows,
    collect_records,
    append_table_rows,
    read_stored_records,
    make_table_df,
    collect_tuples,
)

# For each column of a corrupted row, the index of the column its value belongs in.
COLUMN_SHIFTS = {
    "right": (None, 0, 1, 2, 3, 4),
    "two right": (None, None, 0, 1, 2, 3),
    "left": (1, 2, 3, 4, 5, None),
    "two left": (2, 3, 4, 5, None, None),
    "votes right": (0, 1, None, 2, 3, 4),
    "votes left": (0, 2, 3, 4, 5, None),
    "none": (0, 1, 2, 3, 4, 5),
    "only a gap": (0, 1, 2, None, 4, 5),
}


def area(state: str, district: str | None, *measures: int | None) -> dict:
    election = {"wahljahr": 2022, "wahltyp": "Landtagswahl", "bundesland": state}
    return {
        **election,
        "wahlkreis_id": district,
        **dict(zip(TURNOUT_MEASURES, measures)),
    }


def test_repairs_only_rows_that_reconcile_after_realignment(spark, folders):
    repairable = (None, 100, 60, 58, 2, 59)
    unrepairable = (None, 100, 60, 50, 2, 59)
    append_table_rows(
        folders.cleaned,
        AREA_TURNOUT,
        [area("S", "1", *repairable), area("S", "2", *unrepairable)],
    )
    result_df = jobs.repair_turnout(spark, folders.cleaned, folders.output)
    expected = [(100, 60, 58, 2, 59, None, True), (*unrepairable, False)]
    assert_rows(result_df.select(*TURNOUT_MEASURES, "repaired"), expected)

    lake = Lake(spark, folders.output)
    assert_rows(lake.read_report("repaired_turnout", "repaired_rows"), [("S", 2022, 1)])
    stored_df = spark.read.parquet(lake.path("repaired_turnout"))
    assert stored_df.dtypes == list(AREA_TURNOUT.columns.items())
    assert shifts.repair_right_shift(stored_df).filter("repaired").isEmpty()


def test_recovers_unknown_column_shifts_and_preserves_valid_rows(spark, data_dir):
    rng = random.Random(12)
    corrupted_rows = []
    expected_by_id = {}
    for row_id, row in enumerate(read_stored_records(data_dir, AREA_TURNOUT)):
        values = [row[measure] for measure in TURNOUT_MEASURES]
        if None in values or not values[1] == sum(values[2:4]) == sum(values[4:]):
            continue
        shift_name, source_indices = rng.choice(list(COLUMN_SHIFTS.items()))
        shifted_values = dict(
            zip(
                TURNOUT_MEASURES,
                [None if i is None else values[i] for i in source_indices],
            )
        )
        corrupted_rows.append(
            row
            | shifted_values
            | {"wahlbezirk_id": str(row_id), "wahlbezirk_name": shift_name}
        )
        expected_by_id[str(row_id)] = [
            value if i in source_indices else None for i, value in enumerate(values)
        ]

    recovered_rows = collect_records(
        shifts.recover_unknown_shifts(
            make_table_df(spark, AREA_TURNOUT, corrupted_rows)
        )
    )
    accuracy = {}
    for shift_name in COLUMN_SHIFTS:
        matches = [
            [row[measure] for measure in TURNOUT_MEASURES]
            == expected_by_id[row["wahlbezirk_id"]]
            for row in recovered_rows
            if row["wahlbezirk_name"] == shift_name
        ]
        accuracy[shift_name] = sum(matches) / len(matches)
    assert accuracy["none"] == accuracy["only a gap"] == 1
    assert min(accuracy.values()) >= 0.95, accuracy


def test_detects_only_the_known_column_shift_in_sample_data(spark, data_dir):
    turnout_df = read_table(spark, data_dir, AREA_TURNOUT)
    recovered_df = shifts.recover_unknown_shifts(turnout_df).filter("repaired")
    assert set(collect_tuples(recovered_df.select("wahljahr", "shift"))) == {(2019, 1)}

    # Exclude rows that already reconcile: the fixed rule also shifts the few that reconcile either way.
    unreconciled_df = turnout_df.filter(
        ~checks.vote_residuals()["check_erst"].eqNullSafe(0)
    )
    rule_repaired_df = shifts.repair_right_shift(unreconciled_df).filter("repaired")
    assert set(collect_tuples(rule_repaired_df)) <= set(
        collect_tuples(recovered_df.select(rule_repaired_df.columns))
    )


def test_summary_does_not_double_count_total_rows(spark, folders):
    def make_city_row(
        name: str, area_id: str, precinct_type: str, eligible: int, voters: int
    ) -> dict:
        fields = {
            "stadt": name,
            "gebietsnummer": area_id,
            "stimmbezirksart": precinct_type,
        }
        measures = {"wahlberechtigte": eligible, "waehler": voters}
        return area("Bayern", None) | {"city": fields | measures}

    nrw = "Nordrhein-Westfalen"
    area_rows = [area(nrw, "1", 8, 1), area(nrw, "0", 8, 1), area("Sachsen", "0", 0, 5)]
    city_rows = [
        *[make_city_row("A", area_id, "11", 30, 15) for area_id in ("1", "162", "162")],
        make_city_row("A", "162", "21", 0, 5),
        make_city_row("No postal total", "162", "11", 70, 7),
    ]
    append_table_rows(folders.cleaned, AREA_TURNOUT, area_rows)
    append_table_rows(folders.cleaned, TURNOUT_SOURCES, city_rows)
    jobs.publish_turnout(spark, folders.cleaned, folders.output)
    publish_city_turnout(spark, folders.cleaned, folders.output)

    summary_df = jobs.publish_state_summary(spark, folders.output)
    assert_rows(
        summary_df.select(
            "bundesland", "wahlberechtigte", "waehler", "wahlbeteiligung_pct"
        ),
        [(nrw, 8, 1, 12.5), ("Sachsen", 0, 5, None), ("Bayern", 30, 20, 66.67)],
    )
    elections_df = Lake(spark, folders.output).read_report("turnout", "elections")
    assert_rows(
        elections_df, [(nrw, 2022, 2), ("Sachsen", 2022, 1), ("Bayern", 2022, 4)]
    )
    lake = Lake(spark, folders.output)
    assert_rows(lake.read_report("turnout", "duplicates"), [(7, 7, 0)])
    assert ("wahlkreis_id", 4, 7) in collect_tuples(
        lake.read_report("turnout", "nulls")
    )
    area_types = [
        (nrw, None, 2),
        ("Sachsen", None, 1),
        ("Bayern", "11", 3),
        ("Bayern", "21", 1),
    ]
    assert_rows(
        lake.read_report("state_summary", "area_types").drop("wahljahr"), area_types
    )


def test_duplicate_check_lists_only_areas_double_counted_in_summary(spark):
    def make_precinct_row(
        state: str,
        district: str | None,
        precinct_id: str | None,
        name: str,
        voters: int,
    ):
        return area(state, district, 9, voters) | {
            "wahlbezirk_id": precinct_id,
            "wahlbezirk_name": name,
        }

    rows = [
        *[
            make_precinct_row("Sachsen", "0", "1", "Old name", 4),
            make_precinct_row("Sachsen", "0", "1", "New", 5),
        ],
        *[
            make_precinct_row("Hamburg", None, None, name, 1)
            for name in ("Twice", "Twice", "Once")
        ],
        *[
            make_precinct_row("Bayern", None, "1", "City row", voters)
            for voters in (1, 2)
        ],
        *[
            make_precinct_row("Nordrhein-Westfalen", "0", None, "Subtotal", voters)
            for voters in (1, 2)
        ],
    ]
    duplicates_df = checks.find_duplicate_areas(
        make_table_df(spark, AREA_TURNOUT, rows)
    )
    assert_rows(
        duplicates_df.drop("wahljahr", "wahltyp", "gemeinde", "gebietstyp"),
        [("Sachsen", "0", "1", 2, 2, 4, 5), ("Hamburg", None, "Twice", 2, 1, 1, 1)],
    )


def test_fitted_proportions_converge_smoothly_from_prior_to_observed(spark):
    def fit_eligible_ratio(n_rows: int) -> float:
        rows = [area("S", "1", 399, 99, 98, 1, 98, 1)] * n_rows
        return math.exp(
            shifts.fit_proportions(make_table_df(spark, AREA_TURNOUT, rows))[0][0]
        )

    ratio_0, ratio_1, ratio_29, ratio_30, ratio_3000 = map(
        fit_eligible_ratio, (0, 1, 29, 30, 3000)
    )
    assert math.isclose(ratio_0, math.exp(0.6)) and math.isclose(
        ratio_3000, 4, rel_tol=0.01
    )
    assert ratio_0 < ratio_1 < ratio_29 < ratio_30 < ratio_29 + 0.02
