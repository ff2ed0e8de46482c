"""Federal queries over a directory of input tables. Any output is written to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.federal import checks, jobs, regions, results
from tallyhouse.sources.lake import read_table
from tallyhouse.sources.tables import FEDERAL_RESULTS
from tallyhouse.workspace import create_scratch_folder


def federal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national first and second votes per group, with the change from the prior election."""
    return jobs.publish_federal_summary(
        spark, data_dir, create_scratch_folder(spark, "federal")
    )


def federal_turnout_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per area with eligible voters, actual voters, and valid and invalid votes."""
    return results.pivot_turnout_by_area(read_table(spark, data_dir, FEDERAL_RESULTS))


def federal_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate result keys, distinguishing exact duplicates from conflicts."""
    return checks.find_duplicate_keys(read_table(spark, data_dir, FEDERAL_RESULTS))


def federal_rollup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional and national totals that differ from the sum of their child areas."""
    return checks.reconcile_rollups(read_table(spark, data_dir, FEDERAL_RESULTS))


def federal_previous_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results whose previous-election count differs from the originally published count."""
    return checks.find_restated_counts(read_table(spark, data_dir, FEDERAL_RESULTS))


def federal_winner_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's first-vote leader with the declared winner."""
    return checks.check_declared_winners(read_table(spark, data_dir, FEDERAL_RESULTS))


def ticket_splitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's candidate votes with its list votes, per region."""
    return regions.compute_ticket_splitting(
        read_table(spark, data_dir, FEDERAL_RESULTS)
    )


def seat_allocation(
    spark: SparkSession,
    data_dir: str,
    seats_per_district: int = 2,
    threshold_percent: int = 5,
) -> DataFrame:
    """Allocate each region's seats by highest averages to the parties that meet the threshold."""
    federal_results = read_table(spark, data_dir, FEDERAL_RESULTS)
    return regions.seats(federal_results, seats_per_district, threshold_percent)
