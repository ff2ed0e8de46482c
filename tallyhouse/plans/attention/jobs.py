"""Jobs that export the monthly series and load it into the serving store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.attention.series import ACTIVITY_SERIES, monthly_series
from tallyhouse.plans.parliament.pages import CLEANED_ACTIVITIES
from tallyhouse.plans.video.batches import CLEANED_VIDEOS
from tallyhouse.sources.exports import read_export, write_export
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.serving import ServingStore
from tallyhouse.workspace import materialize


def export_activity_series(
    spark: SparkSession, cleaned: str, exports: str
) -> DataFrame:
    """Export parliamentary and video activity per month as ``political_activity_series.csv``."""
    lake = Lake(spark, cleaned)
    series = monthly_series(lake.read(CLEANED_ACTIVITIES), lake.read(CLEANED_VIDEOS))
    return write_export(series.orderBy("month_start"), exports, ACTIVITY_SERIES.name)


def load_series_export(
    spark: SparkSession,
    export: str,
    store: ServingStore,
    no_header: bool = False,
    all_columns: bool = False,
) -> DataFrame:
    """Read the exported series with its schema, overwrite the serving table and return that table.

    With ``no_header``, columns are matched by position. ``all_columns`` also loads columns that
    are not in the schema, with inferred types.
    """
    series = read_export(
        spark, export, ACTIVITY_SERIES, header=not no_header, all_columns=all_columns
    )
    store.overwrite(ACTIVITY_SERIES.name, materialize(series, "export"))
    return store.read(ACTIVITY_SERIES.name)
