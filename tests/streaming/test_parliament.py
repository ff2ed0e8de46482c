from tallyhouse.sources.lake import Lake
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.streaming.parliament import follow_activity_pages, read_current_tables
from tests.samples import document, write_page
from tests.support import assert_rows, stopped_at


def test_newer_version_replaces_child_rows_and_late_stale_version_is_ignored(
    spark, folders
):
    initial_documents = [
        document("a", topics="xy", procedures="p"),
        document("b", topics="z"),
    ]
    write_page(folders.raw, 1, 11, initial_documents)
    write_page(folders.raw, 2, 11, '{"documents": [')
    write_page(folders.raw, 4, 11, "")
    follow_activity_pages(spark, folders.raw, folders.output)

    updated_document = document("a", updated="2021-01-01T00:00:00Z", topics="ww")
    write_page(
        folders.raw,
        3,
        12,
        [updated_document, document("b", updated=None), document(None)],
    )
    with stopped_at(MergeTable, "upsert"):
        follow_activity_pages(spark, folders.raw, folders.output)
    overview_df = follow_activity_pages(spark, folders.raw, folders.output)

    counts_df = overview_df.select(
        "activity_id", "page_id", "descriptor_count", "procedure_count"
    )
    assert_rows(counts_df, [("a", 3, 2, 0), ("b", 1, 1, 0)])
    _, descriptors_df, procedures_df = read_current_tables(spark, folders.output)
    assert_rows(
        descriptors_df.select("activity_id", "descriptor_name"), zip("aab", "wwz")
    )
    assert_rows(procedures_df, [])
    unreadable_df = Lake(spark, folders.output).read_report(
        "activity_stream", "unreadable_pages"
    )
    assert_rows(
        unreadable_df.select("page_id", "problem"),
        [(2, "invalid_json"), (4, "invalid_json")],
    )
