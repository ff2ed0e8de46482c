"""Test the city jobs against a pure-Python reference that reads the same archives sequentially."""

import io
import re
import zipfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.plans.cities import archives, areas, jobs, queries
from tallyhouse.plans.cities.archives import VOTE_KINDS
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.raw import read_city_archives
from tallyhouse.sources.tables import CITY_ARCHIVES
from tests.samples import (
    make_city_archive,
    make_city_sheet,
    write_files_with_manifest,
    make_zip,
)
from tests.support import (
    assert_rows,
    get_file_mtimes,
    stopped_at,
    append_table_rows,
    read_stored_records,
    make_table_df,
    collect_tuples,
)

FIRST, SECOND, TOTAL = VOTE_KINDS

# Synthetic archives covering corruption and edge cases that are underrepresented in the sample data.
TOTALS_SHEET = make_city_sheet(
    "GE;162;11;1.000;;;;400;;;A;1;1", "GE;162;21;0;;;;1 25;;;A;1;1"
)
IRREGULAR_SHEET = make_city_sheet(
    " SB;;11;1,5;-;x;k. A.;7;;;A ;1,234; 12,5 % ; ;1;1;C;3",
    "",
    "SB;1\t2;11;1;1;1;1;1;1;1;Kurz",
    groups="Partei;Anzahl Stimmen;Prozentzahl;" * 2 + "Partei 3;Anzahl Stimmen 3",
)
EDGE_CASE_ARCHIVES = {
    -1: b"",
    -2: make_zip([]),
    -3: make_city_archive(TOTALS_SHEET)[:-30],
    -4: make_zip(
        [
            (FIRST, TOTALS_SHEET),
            (SECOND, TOTALS_SHEET),
            ("alt/", ""),
            (f"alt/{TOTAL}", TOTALS_SHEET),
        ]
    ),
    -5: make_city_archive(TOTALS_SHEET, TOTALS_SHEET, TOTALS_SHEET.encode("latin-1")),
    -6: make_zip(
        [
            (FIRST, IRREGULAR_SHEET),
            *[(member, "\ufeff" + TOTALS_SHEET) for member in VOTE_KINDS],
        ]
    ),
    -7: make_city_archive(IRREGULAR_SHEET, "", "only a header"),
}


@pytest.fixture(scope="module")
def delivered(data_dir) -> list[dict]:
    city_fields = {"wahljahr": 2023, "stadt": "Beispielstadt"}
    edge_cases = [
        {"archive_id": n, **city_fields, "zip_bytes": data}
        for n, data in EDGE_CASE_ARCHIVES.items()
    ]
    return read_stored_records(data_dir, CITY_ARCHIVES) + edge_cases


@pytest.fixture(scope="module")
def raw(delivered, tmp_path_factory) -> str:
    files = [
        ({k: row[k] for k in archives.ARCHIVE_KEY}, row["zip_bytes"])
        for row in delivered
    ]
    return write_files_with_manifest(tmp_path_factory.mktemp("archives"), files)


def expected_entries(delivered: list[dict]) -> list[tuple]:
    rows = []
    for archive in delivered:
        try:
            entries = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"])).infolist()
        except zipfile.BadZipFile:
            entries = []
        archive_size = len(archive["zip_bytes"])
        for name, file_size in [(e.filename, e.file_size) for e in entries] or [
            (None, None)
        ]:
            rows.append(
                (
                    archive["archive_id"],
                    archive_size,
                    name,
                    file_size,
                    name in VOTE_KINDS,
                )
            )
    return rows


def iter_sheets(delivered: list[dict]):
    for archive in delivered:
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"]))
            text_by_member = {
                member: zip_file.read(member).decode("utf-8-sig")
                for member in VOTE_KINDS
            }
        except (zipfile.BadZipFile, KeyError, UnicodeDecodeError):
            continue
        for member, text in text_by_member.items():
            lines = re.split(r"\r?\n", text)
            yield archive, member, lines if lines[-1] else lines[:-1]


def expected_lines(delivered: list[dict]) -> list[tuple]:
    return [
        (archive["archive_id"], member, line_number, line)
        for archive, member, lines in iter_sheets(delivered)
        for line_number, line in enumerate(lines, start=1)
    ]


def number(target_type: type, text: str, strip_pattern: str):
    try:
        return target_type(re.sub(strip_pattern, "", text).replace(",", "."))
    except ValueError:
        return None


def expected_results(delivered: list[dict]) -> list[tuple]:
    rows = []
    for archive, member, lines in iter_sheets(delivered):
        header = lines[0].split(";") if lines else []
        column_indices = [
            [i for i, name in enumerate(header) if name.startswith(prefix)]
            for prefix in ("Partei", "Anzahl Stimmen", "Prozentzahl")
        ]
        election = (archive["wahljahr"], "Landtagswahl", "Bayern", archive["stadt"])
        for line in lines[1:]:
            cells = defaultdict(str, enumerate(line.split(";")))
            codes = [cells[i] or None for i in range(3)]
            counts = [number(int, cells[i], r"[.\s]") for i in range(3, 10)]
            area = (archive["archive_id"], *codes, *counts, VOTE_KINDS[member])
            for party_idx, votes_idx, share_idx in zip(*column_indices):
                measures = number(int, cells[votes_idx], r"[.,\s]"), number(
                    float, cells[share_idx], "%"
                )
                if cells[party_idx].strip(" "):
                    rows.append((*area, cells[party_idx], *measures, *election))
    return rows


def expected_turnout(delivered: list[dict]) -> list[tuple]:
    totals_by_city = defaultdict(list)
    for row in expected_results(delivered):
        if row[2] == "162":
            totals_by_city[row[15], row[18]].append(row)
    rows = []
    for city_key, totals in totals_by_city.items():
        eligible, in_person, postal = (
            max(
                (
                    row[i]
                    for row in totals
                    if row[3] == precinct_type and row[i] is not None
                ),
                default=None,
            )
            for i, precinct_type in ((4, "11"), (8, "11"), (8, "21"))
        )
        voters = None if None in (in_person, postal) else in_person + postal
        turnout = None
        if eligible and voters is not None:
            unrounded_pct = Decimal(100 * voters) / eligible
            turnout = float(unrounded_pct.quantize(Decimal("0.01"), ROUND_HALF_UP))
        rows.append(("Bayern", *city_key, eligible, voters, turnout))
    return rows


def test_lists_all_archive_members(spark, raw, delivered):
    assert_rows(
        archives.list_archive_members(read_city_archives(spark, raw)),
        expected_entries(delivered),
    )


def test_extracts_valid_archives_and_reports_rejected_ones(
    spark, raw, delivered, folders
):
    assert_rows(
        jobs.extract_city_sheets(spark, raw, folders.output), expected_lines(delivered)
    )
    rejected_df = Lake(spark, folders.output).read_report(
        "city_archives", "refused_archives"
    )
    rejection_reasons = dict(
        collect_tuples(
            rejected_df.filter("archive_id < 0").select("archive_id", "problem")
        )
    )
    assert rejection_reasons == {
        -1: "unreadable",
        -2: "incomplete",
        -3: "unreadable",
        -4: "incomplete",
        -5: "not_utf8",
    }


def test_unpivots_column_groups_into_typed_rows(spark, raw, delivered, folders):
    assert_rows(
        jobs.publish_city_results(spark, raw, folders.output),
        expected_results(delivered),
    )
    unequal_groups_df = Lake(spark, folders.output).read_report(
        "city_archives", "unequal_groups"
    )
    assert_rows(
        unequal_groups_df.filter("archive_id < 0"),
        [(-7, 2023, "Beispielstadt", FIRST, 3, 3, 2)],
    )


def test_pipeline_resumes_after_last_completed_step(spark, raw, delivered, folders):
    with stopped_at(Lake, "overwrite"):
        jobs.run_city_chain(spark, raw, folders.output)
    extracted_mtimes = get_file_mtimes(folders.output)
    assert_rows(
        jobs.run_city_chain(spark, raw, folders.output), expected_turnout(delivered)
    )
    assert (
        extracted_mtimes
        and extracted_mtimes.items() <= get_file_mtimes(folders.output).items()
    )
    assert_rows(
        Lake(spark, folders.output).read(jobs.CITY_RESULTS), expected_results(delivered)
    )


def test_reconciles_total_votes_with_first_and_second_votes(spark, delivered, folders):
    groups = defaultdict(dict)
    for row in expected_results(delivered):
        if (votes := row[13]) is not None:
            votes_by_type = groups[*row[:4], row[12]]
            votes_by_type[row[11]] = max(votes, votes_by_type.get(row[11], votes))
    counts = {
        key: map(votes_by_type.get, VOTE_KINDS.values())
        for key, votes_by_type in groups.items()
    }
    expected = [
        (*key, first, second, total, total - first - second)
        for key, (first, second, total) in counts.items()
        if None not in (first, second, total) and total != first + second
    ]
    append_table_rows(folders.cleaned, CITY_ARCHIVES, delivered)
    assert_rows(queries.city_vote_reconcile(spark, folders.cleaned), expected)


def test_publishes_single_archive_by_path_with_quality_reports(
    spark, folders, tmp_path
):
    lines = [f"{code};7;11;9;;;;5;;;A;1;1" for code in ("SB", "SB", "GE")]
    (path := tmp_path / "city.zip").write_bytes(
        make_city_archive(make_city_sheet(*lines), "", "")
    )
    jobs.publish_city_results(
        spark, str(path), folders.output, city="Beispielstadt", year=2023
    )
    lake = Lake(spark, folders.output)
    duplicate_keys = [(2023, "Beispielstadt", "7", "11", "Erststimme", "A", 3)]
    assert_rows(lake.read_report("city_results", "repeated_keys"), duplicate_keys)
    assert_rows(lake.read_report("city_results", "duplicates"), [(3, 2, 1)])
    null_counts = collect_tuples(lake.read_report("city_results", "nulls"))
    assert {("ungueltige_stimmen", 3, 3), ("waehler", 0, 3)} <= set(null_counts)


def test_reports_archive_missing_from_manifest(spark, folders, tmp_path):
    raw_dir = write_files_with_manifest(
        folders.raw, [({"archive_id": 1}, make_city_archive(TOTALS_SHEET))]
    )
    (tmp_path / "raw" / "files" / "forgotten.zip").write_bytes(
        make_city_archive(TOTALS_SHEET)
    )
    assert jobs.extract_city_sheets(spark, raw_dir, folders.output).count() == 9
    unlisted_df = Lake(spark, folders.output).read_report(
        "city_archives", "unlisted_files"
    )
    assert_rows(unlisted_df, [("forgotten.zip",)])


def test_reconciliation_reports_only_missing_or_mismatched_totals(spark):
    columns = ("stadt", "gebietsnummer", "wahlberechtigte", "waehler")
    rows = [
        *[
            ("postal", "162", None, 5),
            ("postal", "1", None, 2),
            ("postal", "2", None, 3),
        ],
        *[("wrong", "162", None, 9), ("wrong", "1", 4, 2), ("wrong", "1", 4, 2)],
        *[("no total", "1", None, 2), ("no precinct", "162", None, 7)],
    ]
    results_df = make_table_df(
        spark, jobs.CITY_RESULTS, [dict(zip(columns, row)) for row in rows]
    )
    assert_rows(
        areas.reconcile_totals(results_df).drop(
            "wahljahr", "bundesland", "stimmbezirksart"
        ),
        [
            ("wrong", "wahlberechtigte", None, 1, 4, None, "total_unstated"),
            ("wrong", "waehler", 9, 1, 2, 7, "differs"),
            ("no total", "wahlberechtigte", None, 1, None, None, "absent"),
            ("no total", "waehler", None, 1, 2, None, "absent"),
            ("no precinct", "waehler", 7, 0, None, None, "precincts_unstated"),
        ],
    )
