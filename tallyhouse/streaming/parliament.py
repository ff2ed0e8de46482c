"""Streaming ingestion of raw activity pages.

Each activity is stored in one row with its descriptors and procedure links. A new version replaces
all three atomically, so an interruption cannot leave parent and child records at different versions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.documents import list_length
from tallyhouse.plans.parliament import pages
from tallyhouse.plans.parliament.consolidate import VERSION_ORDER
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.raw import read_empty_activity_pages, stream_activity_pages
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    StreamReport,
    get_checkpoint_path,
    process_available_batches,
)
from tallyhouse.workspace import cached

CURRENT_DOCUMENTS = Table(
    "current_activities",
    {
        **pages.CLEANED_ACTIVITIES.columns,
        **{
            name: pages.DOCUMENT_FIELDS[name]
            for name in pages.CHILD_ARRAY_FIELDS.values()
        },
    },
)


def follow_activity_pages(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest version of each activity and its child records from new pages.

    Unreadable pages are reported per micro-batch and do not fail the stream. Returns a summary of
    the current activities.
    """
    lake = Lake(spark, output)
    table = _open_document_table(spark, output)
    unreadable_report = StreamReport(lake, "activity_stream", "unreadable_pages")

    def upsert_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        with cached(pages.parse_pages(batch_df)) as parsed_df:
            unreadable_report.add(pages.unreadable_pages(parsed_df), micro_batch_id)
            valid_df = pages.documents(parsed_df).filter(isnotnull("id"))
            documents_df = pages.extract_activity_rows(
                valid_df, *pages.CHILD_ARRAY_FIELDS.values()
            )
            table.upsert(table.merge(documents_df), micro_batch_id)

    process_available_batches(
        stream_activity_pages(spark, landing, files_per_batch),
        get_checkpoint_path(table),
        upsert_batch,
    )
    empty_pages_df = pages.parse_pages(read_empty_activity_pages(spark, landing))
    unreadable_report.add_empty_files(pages.unreadable_pages(empty_pages_df))
    return table.read().select(
        col("id").alias("activity_id"),
        "page_id",
        "aktualisiert",
        "datum",
        "person_id",
        "aktivitaetsart",
        list_length("deskriptor").alias("descriptor_count"),
        list_length("vorgangsbezug").alias("procedure_count"),
    )


def read_current_tables(
    spark: SparkSession, output: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the current activities, descriptors and procedure links written by the stream."""
    documents_df = _open_document_table(spark, output).read()
    return (
        documents_df.select(*pages.CLEANED_ACTIVITIES.columns),
        pages.extract_child_rows(documents_df, pages.CLEANED_DESCRIPTORS),
        pages.extract_child_rows(documents_df, pages.CLEANED_PROCEDURES),
    )


def _open_document_table(spark: SparkSession, root: str) -> MergeTable:
    deduplicate = partial(latest_per_key, key=["id"], version=VERSION_ORDER)
    return MergeTable(spark, root, CURRENT_DOCUMENTS, ["id"], deduplicate)
