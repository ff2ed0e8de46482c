"""Tests for the parliament jobs on synthetic pages, and for analyses not expressible in SQL."""

from collections import Counter
from datetime import date

import pytest

from tallyhouse.plans.parliament import analysis, checks, consolidate, jobs, queries
from tallyhouse.plans.parliament.pages import (
    CLEANED_ACTIVITIES,
    CLEANED_DESCRIPTORS,
    CLEANED_PROCEDURES,
)
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.tables import (
    ACTIVITIES,
    ACTIVITY_DESCRIPTORS,
    ACTIVITY_PROCEDURES,
)
from tests.operators.test_components import reference_components
from tests.samples import document, write_page
from tests.support import (
    assert_rows,
    get_file_mtimes,
    make_df,
    utc_timestamp,
    get_physical_plan,
    settings,
    get_shuffled_columns,
    stopped_at,
    append_table_rows,
    read_stored_records,
    make_table_df,
    collect_tuples,
)

KINDS = ("Rede", "Plenarprotokoll")


def test_invalid_values_become_null_and_malformed_pages_are_reported(spark, folders):
    source_ref = {
        "id": 7,
        "datum": "2020-11-04",
        "verteildatum": "bald",
        "urheber": ["B", "A"],
    }
    invalid_dates_doc = document("1", "2020-02-30", "gestern") | {
        "wahlperiode": 19,
        "fundstelle": source_ref,
    }
    null_id_doc = document(None) | {"fundstelle": {"urheber": []}, "deskriptor": None}
    write_page(folders.raw, 1, 11, [invalid_dates_doc, null_id_doc])
    write_page(folders.raw, 2, 11, '{"documents": [{"id": "cut off')
    write_page(folders.raw, 3, 12, '{"code": 500}')

    activities_df = jobs.ingest_activity_pages(spark, folders.raw, folders.cleaned)
    assert_rows(
        activities_df.select(
            "id", "wahlperiode", "datum", "fundstelle_id", "verteildatum", "urheber"
        ),
        [
            ("1", 19, None, "7", None, ["B", "A"]),
            (None, None, date(2020, 11, 5), None, None, []),
        ],
    )
    lake = Lake(spark, folders.cleaned)
    assert_rows(
        lake.read_report("activity_pages", "unreadable_pages").drop("file"),
        [(2, 2020, 11, "invalid_json"), (3, 2020, 12, "no_documents")],
    )
    assert ("aktualisiert", 1, 2) in collect_tuples(
        lake.read_report("activity_pages", "nulls")
    )


def test_zero_byte_page_clears_its_partition_and_unpartitioned_page_is_reported(
    spark, folders
):
    write_page(folders.raw, 1, 10, [document("old")])
    jobs.ingest_activity_pages(spark, folders.raw, folders.cleaned)
    write_page(folders.raw, 1, 10, "")
    write_page(folders.raw, 2, 11, [document("good")])
    write_page(folders.raw, 3, 11, [document("stray")]).rename(
        f"{folders.raw}/page-3.json"
    )

    activities_df = jobs.ingest_activity_pages(spark, folders.raw, folders.cleaned)
    assert_rows(activities_df.select("id"), [("good",)])
    unreadable_df = Lake(spark, folders.cleaned).read_report(
        "activity_pages", "unreadable_pages"
    )
    expected = [(1, 2020, 10, "invalid_json"), (3, None, None, "no_month_folder")]
    assert_rows(unreadable_df.drop("file"), expected)


def test_procedure_link_with_two_titles_is_reported_as_duplicate_key(spark, folders):
    links = {"vorgangsbezug": [{"id": "p", "titel": title} for title in ("old", "new")]}
    write_page(
        folders.raw, 1, 10, [document("a") | links, document("b", procedures="pp")]
    )
    jobs.ingest_activity_pages(spark, folders.raw, folders.cleaned)
    jobs.publish_procedures(spark, folders.cleaned, folders.output)
    duplicate_keys_df = Lake(spark, folders.output).read_report(
        "activity_procedures", "repeated_keys"
    )
    assert_rows(
        duplicate_keys_df.select("activity_id", "procedure_id", "row_count"),
        [("a", "p", 2)],
    )


def test_counts_partition_mismatches_and_originator_activity_per_month(spark, tmp_path):
    may, june = date(2020, 5, 1), date(2020, 6, 1)
    columns = ("id", "datum", "person_id", "urheber")
    rows = [
        ("1", may, "x", ["A", "B", "A"]),
        ("2", june, "x", ["A"]),
        ("3", june, "x", ["A"]),
    ]
    rows.append(("4", None, "y", ["A"]))
    partition = {"folder_year": 2020, "folder_month": 5}
    append_table_rows(
        tmp_path, ACTIVITIES, [dict(zip(columns, row)) | partition for row in rows]
    )
    mismatches_df = queries.activity_folder_check(spark, str(tmp_path))
    assert_rows(mismatches_df, [(2020, 5, 4, 1, 2, 50.0, june)])
    originators_df = queries.originator_monthly_activity(spark, str(tmp_path))
    assert_rows(
        originators_df, [(may, "A", 1, 1, 1), (may, "B", 1, 1, 1), (june, "A", 2, 0, 1)]
    )


def test_reload_overwrites_one_month_in_all_tables_after_interruption(spark, folders):
    for page_id, month in enumerate((10, 11)):
        write_page(
            folders.raw, page_id, month, [document("old", topics="t", procedures="p")]
        )
    jobs.ingest_activity_pages(spark, folders.raw, folders.cleaned)
    october_mtimes = {
        item
        for item in get_file_mtimes(folders.cleaned).items()
        if "month=10" in item[0]
    }

    write_page(folders.raw, 0, 10, [document("ignored")])
    write_page(folders.raw, 1, 11, [document("new", topics="uu")])
    with stopped_at(
        Lake, "replace_partitions", lambda _, table, *__: table is CLEANED_PROCEDURES
    ):
        jobs.reload_activity_month(spark, folders.raw, folders.cleaned, 2020, 11)
    jobs.reload_activity_month(
        spark, folders.raw, folders.cleaned, 2020, 11, single_file=True
    )

    lake = Lake(spark, folders.cleaned)
    old_row = ("old", 10)
    new_row = ("new", 11)
    child_columns = ("activity_id", "folder_month")
    assert_rows(
        lake.read(CLEANED_ACTIVITIES).select("id", "folder_month"), [old_row, new_row]
    )
    assert_rows(
        lake.read(CLEANED_DESCRIPTORS).select(*child_columns),
        [old_row, new_row, new_row],
    )
    assert_rows(lake.read(CLEANED_PROCEDURES).select(*child_columns), [old_row])
    assert (
        len(october_mtimes) == 3
        and october_mtimes <= get_file_mtimes(folders.cleaned).items()
    )


def test_pipeline_resumes_after_last_completed_layer(spark, folders):
    later_ts = "2020-12-01T10:30:00Z"
    tied_ts = "2020-12-01T11:00:00+01:00"
    write_page(
        folders.raw,
        9,
        10,
        [document("a", "2020-01-01", later_ts), document("b", "2020-09-09")],
    )
    write_page(
        folders.raw,
        1,
        11,
        [document("a", topics="t"), document("b", "2020-02-02", tied_ts)],
    )
    write_page(folders.raw, 2, 11, [document("c"), document("c", None), document(None)])
    write_page(folders.raw, 3, 12, [document("c", updated=None, procedures="pp")])

    with stopped_at(Lake, "overwrite", lambda _, name, *__: name == "activity_summary"):
        jobs.run_parliament_chain(spark, folders.raw, folders.output)
    cleaned_mtimes = get_file_mtimes(f"{folders.output}/cleaned")
    summary_df = jobs.run_parliament_chain(spark, folders.raw, folders.output)

    assert_rows(
        summary_df,
        [(2020, 1, *KINDS, 1), (2020, 2, *KINDS, 1), (None, None, *KINDS, 1)],
    )
    assert get_file_mtimes(f"{folders.output}/cleaned") == cleaned_mtimes
    published_lake = Lake(spark, f"{folders.output}/published")
    descriptors_df = spark.read.parquet(published_lake.path("activity_descriptors"))
    assert_rows(descriptors_df, [("a", "t", "Sachbegriffe", 2020, 1)])

    jobs.run_parliament_chain(spark, folders.raw, folders.output, audit=True)
    assert_rows(published_lake.read_report("activities", "duplicates"), [(0, 3, 3)])
    assert_rows(
        published_lake.read_report("activity_procedures", "undated_rows"), [(1, 1, 0)]
    )
    duplicates_df = published_lake.read_report("activity_procedures", "duplicates")
    assert_rows(duplicates_df, [("before", 2, 1, 1), ("after", 1, 1, 0)])


def test_child_rows_are_shuffled_and_sorted_once_for_deduplication_and_join(
    spark, data_dir
):
    lake = Lake(spark, data_dir)
    parent_df = lake.read(ACTIVITIES).selectExpr("id AS activity_id", "datum")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = consolidate.join_activity_month(
            lake.read(ACTIVITY_PROCEDURES), parent_df
        )
        assert get_physical_plan(joined_df).count(") Sort\n") == 2
        assert (
            sum(
                "procedure_title" in columns
                for columns in get_shuffled_columns(joined_df)
            )
            == 1
        )


def test_version_check_uses_one_shuffle(spark, data_dir):
    assert (
        len(
            get_shuffled_columns(
                checks.check_versions(Lake(spark, data_dir).read(ACTIVITIES))
            )
        )
        == 1
    )


def test_activity_month_join_handles_edge_cases_regardless_of_skew(spark, any_crowding):
    dated_topics = [
        ("a", "t", "x"),
        ("a", "T", "x"),
        ("a", None, "x"),
        ("a", "", None),
        ("b", "t", "x"),
    ]
    undated_topics = [("no date", "t", "x"), ("absent", None, None), ("", "t", "x")]
    all_topics = [
        *dated_topics,
        *undated_topics,
        *[dated_topics[0]] * 20,
        (None, "t", "x"),
    ]
    rows = [(*topic, 2020, month) for topic in all_topics for month in (1, 2)]
    child_df = make_df(
        spark, ACTIVITY_DESCRIPTORS.ddl, [*rows, ("b", "faulty", "x", 2019, 5)]
    )
    activity_dates = [
        ("a", date(2020, 3, 1)),
        ("b", date(2020, 3, 9)),
        ("no date", None),
    ]
    parent_df = make_df(
        spark,
        "activity_id string, datum date",
        [*activity_dates, (None, date(2020, 4, 1))],
    )

    expected = [
        *[(*row, 2020, 3) for row in dated_topics],
        *[(*row, None, None) for row in undated_topics],
    ]
    assert_rows(consolidate.join_activity_month(child_df, parent_df), expected)
    assert_rows(consolidate.join_activity_month(child_df.limit(0), parent_df), [])


def test_version_check_handles_edge_cases_regardless_of_skew(spark, any_crowding):
    columns = ("id", "aktualisiert", "folder_year", "folder_month")
    updated_at = utc_timestamp("2020-06-01")
    rows = [
        *[("a", updated_at, 2020, 1)] * 20,
        ("a", updated_at, 2020, 2),
        ("a", None, 2021, 2),
    ]
    rows += [(None, None, 2020, 1), (None, None, 2020, 1), ("", None, 2020, 1)]
    activities_df = make_table_df(
        spark, ACTIVITIES, [dict(zip(columns, row)) for row in rows]
    )

    expected = [
        ("a", 22, 19, 2, 1, [2020, 2021], [1, 2]),
        (None, 2, 1, 1, 0, [2020], [1]),
    ]
    assert_rows(checks.check_versions(activities_df), expected)
    assert_rows(checks.check_versions(activities_df.limit(0)), [])


def test_publish_refuses_to_overwrite_input(spark, folders):
    with pytest.raises(ValueError, match="overwrite the input"):
        jobs.publish_parliament_tables(
            spark, folders.cleaned, f"file://{folders.cleaned}/"
        )


def test_procedure_clusters_match_reference_connected_components(spark, data_dir):
    edges = [
        (row["procedure_id"], row["activity_id"])
        for row in read_stored_records(data_dir, ACTIVITY_PROCEDURES)
        if row["procedure_id"] is not None
        and (row["folder_year"], row["folder_month"]) != (2019, 5)
    ]
    assert_rows(
        queries.procedure_clusters(spark, data_dir), reference_components(edges)
    )


def assert_frequent_topics(actual: list[tuple], topics: list[tuple[int, str]]) -> None:
    """Assert that topics in at least 1% of a year's rows are included and those below 0.5% are not."""
    topic_counts = Counter(topics)
    year_counts = Counter(year for year, _ in topics)
    for year, name, estimate, year_total in actual:
        assert (
            year_total == year_counts[year]
            and topic_counts[year, name] >= 0.005 * year_total
        )
        assert estimate == pytest.approx(
            topic_counts[year, name], abs=0.0025 * year_total
        )
    frequent_topics = {
        topic
        for topic, count in topic_counts.items()
        if count >= 0.01 * year_counts[topic[0]]
    }
    assert frequent_topics and frequent_topics <= {row[:2] for row in actual}


def test_frequent_topic_estimates_are_within_error_bounds(spark, data_dir):
    rows = read_stored_records(data_dir, ACTIVITY_DESCRIPTORS)
    topics = [(row["folder_year"], row["descriptor_name"]) for row in rows]
    non_null_topics = [topic for topic in topics if topic[1] is not None]
    assert_frequent_topics(
        collect_tuples(queries.approx_frequent_topics(spark, data_dir)), non_null_topics
    )


def test_finds_frequent_topics_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 100 = 0 THEN 'in' WHEN id % 202 = 1 THEN 'out' ELSE string(id) END"
    topics_df = spark.range(200_000).selectExpr(
        "2020 AS folder_year", f"{name_expr} AS descriptor_name"
    )
    assert_frequent_topics(
        collect_tuples(analysis.estimate_frequent_topics(topics_df)),
        collect_tuples(topics_df),
    )
