"""Jobs that publish federal results. The input may be partitioned by election year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import duplicate_counts, repeated_keys, row_counts
from tallyhouse.plans.federal import results
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.tables import FEDERAL_RESULTS


def publish_federal_results(
    spark: SparkSession, cleaned: str, output: str
) -> DataFrame:
    """Publish standardized results partitioned by year, and report duplicates and coverage."""
    lake = Lake(spark, output)
    standardized = results.standardize_results(
        read_table(spark, cleaned, FEDERAL_RESULTS)
    )
    stored_results = lake.overwrite("federal_standard", standardized, ["wahljahr"])
    lake.report(
        "federal_standard",
        duplicates=duplicate_counts(stored_results),
        coverage=row_counts(stored_results, ["wahljahr", "gebietstyp", "stimmenart"]),
    )
    return stored_results


def publish_federal_summary(
    spark: SparkSession, cleaned: str, output: str
) -> DataFrame:
    """Publish national vote totals partitioned by year, and report duplicate keys."""
    lake = Lake(spark, output)
    summary = results.filter_national_results(
        results.standardize_results(read_table(spark, cleaned, FEDERAL_RESULTS))
    )
    stored_summary = lake.overwrite("federal_summary", summary, ["wahljahr"])
    lake.report(
        "federal_summary",
        repeated_keys=repeated_keys(stored_summary, results.SUMMARY_KEY),
    )
    return stored_summary
