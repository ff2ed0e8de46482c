"""Turnout queries over a directory of input tables. Outputs are written to a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.quality import null_profile
from tallyhouse.plans.cities.jobs import publish_city_turnout
from tallyhouse.plans.turnout import checks, jobs, shifts, summary, unify
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.tables import AREA_TURNOUT, TURNOUT_SOURCES
from tallyhouse.workspace import create_scratch_folder


def turnout_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas from all turnout sources in the standard 16-column schema."""
    return jobs.publish_turnout(
        spark, data_dir, create_scratch_folder(spark, "turnout")
    )


def state_turnout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voter counts, valid and invalid votes, and turnout for each state election."""
    output_dir = create_scratch_folder(spark, "turnout")
    run_concurrently(
        spark,
        lambda: jobs.store_turnout(spark, data_dir, output_dir),
        lambda: publish_city_turnout(spark, data_dir, output_dir),
    )
    return jobs.publish_state_summary(spark, output_dir)


def turnout_partition_read(
    spark: SparkSession,
    data_dir: str,
    state: str = "Nordrhein-Westfalen",
    year: int = 2022,
) -> DataFrame:
    """Write the turnout table partitioned by state and year, then read back a single partition."""
    lake = Lake(spark, create_scratch_folder(spark, "turnout"))
    turnout = read_table(spark, data_dir, AREA_TURNOUT)
    lake.overwrite(AREA_TURNOUT.name, turnout, AREA_TURNOUT.split_by)
    return lake.read_partition(AREA_TURNOUT, (state, year))


def turnout_shift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnout rows with one-column right shifts repaired."""
    return jobs.repair_turnout(spark, data_dir, create_scratch_folder(spark, "turnout"))


def unknown_shift_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnout rows with column shifts of any direction, offset and span repaired."""
    return shifts.recover_unknown_shifts(read_table(spark, data_dir, AREA_TURNOUT))


def turnout_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnout by municipality, district and state for drill-down."""
    return summary.build_rollup(read_table(spark, data_dir, AREA_TURNOUT))


def municipality_turnout_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each municipality's turnout since its previous election."""
    return summary.compute_municipality_change(
        read_table(spark, data_dir, AREA_TURNOUT)
    )


def turnout_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the standard turnout table."""
    return null_profile(read_table(spark, data_dir, AREA_TURNOUT))


def turnout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, areas and voters per state election and area type."""
    return checks.coverage(read_table(spark, data_dir, AREA_TURNOUT))


def turnout_area_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return areas with exact duplicates or conflicting rows in the unified table."""
    lake = Lake(spark, data_dir)
    return checks.find_duplicate_areas(
        unify.union_sources(lake.read(AREA_TURNOUT), lake.read(TURNOUT_SOURCES))
    )


def turnout_balance_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distribution of residuals (voters minus valid and invalid votes)."""
    return checks.count_balance_residuals(read_table(spark, data_dir, AREA_TURNOUT))


def precinct_turnout_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precincts whose turnout exceeds 100% or is far from their election's median."""
    return checks.find_outliers(read_table(spark, data_dir, AREA_TURNOUT))
