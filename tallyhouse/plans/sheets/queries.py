"""State sheet queries over a directory of input tables. Outputs are written to a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.sheets import audit, jobs, results
from tallyhouse.plans.sheets.layout import locate_headers
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.raw import read_state_sheets
from tallyhouse.sources.tables import STATE_SHEETS
from tallyhouse.workspace import create_scratch_folder


def district_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return second-vote shares per district and party, with district turnout."""
    raw_path = Lake(spark, data_dir).path(STATE_SHEETS.name)
    return jobs.export_vote_shares(
        spark, raw_path, create_scratch_folder(spark, "sheets")
    )


def party_results_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's votes and vote share per state, election and vote type."""
    raw_path = Lake(spark, data_dir).path(STATE_SHEETS.name)
    return jobs.publish_party_results(
        spark, raw_path, create_scratch_folder(spark, "sheets")
    )


def district_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's first-vote winner and the margin over the runner-up."""
    return results.winners(_read_sheets_with_headers(spark, data_dir))


def sheet_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric, null-sentinel, unparseable and missing vote cells in each sheet."""
    return audit.cell_audit(_read_sheets_with_headers(spark, data_dir))


def sheet_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are present, missing or reordered in each election's sheets."""
    return audit.detect_header_drift(_read_sheets_with_headers(spark, data_dir))


def sheet_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parties whose votes on a sheet's total line differ from the sum of its districts."""
    return results.reconcile_totals(_read_sheets_with_headers(spark, data_dir))


def _read_sheets_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return locate_headers(
        read_state_sheets(spark, Lake(spark, data_dir).path(STATE_SHEETS.name))
    )
