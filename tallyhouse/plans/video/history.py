"""View growth and channel title history derived from successive fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallyhouse.functions.times import MICROS_PER_HOUR, micros_between
from tallyhouse.operators.sequences import value_runs, with_previous


def compute_view_growth(fetches: DataFrame) -> DataFrame:
    """Compute total and hourly views gained since each video's previous non-null view count."""
    counts = fetches.select("video_id", "fetched_at", "view_count").filter(
        isnotnull("view_count")
    )
    lagged_df = with_previous(counts.distinct(), ["video_id"], "fetched_at")
    view_delta = col("view_count") - col("previous.view_count")
    elapsed_hours = (
        micros_between("previous.fetched_at", "fetched_at") / MICROS_PER_HOUR
    )
    return lagged_df.filter(isnotnull("previous")).select(
        "video_id",
        "fetched_at",
        col("previous.fetched_at").alias("previous_fetched_at"),
        "view_count",
        view_delta.alias("views_gained"),
        (view_delta / elapsed_hours).alias("views_per_hour"),
    )


def build_title_history(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of channel titles with contiguous validity periods.

    Timestamp ties are resolved by taking the maximum title. Reverting to an earlier title starts
    a new version.
    """
    observed_titles = (
        fetches.filter(isnotnull("channel_id") & isnotnull("channel_title"))
        .groupBy("channel_id", "fetched_at")
        .agg(F.max("channel_title").alias("channel_title"))
    )
    runs = value_runs(observed_titles, ["channel_id"], "fetched_at", "channel_title")
    return runs.withColumnsRenamed({"run_no": "version_no", "row_count": "fetch_count"})
