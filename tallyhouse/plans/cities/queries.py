"""City queries over a directory of input tables. Any output is written to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.cities import archives, areas, jobs, results
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.raw import read_city_archives
from tallyhouse.sources.tables import CITY_ARCHIVES, TURNOUT_SOURCES
from tallyhouse.workspace import create_scratch_folder


def city_vote_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return areas and parties whose total votes differ from the sum of first and second votes."""
    archives_path = Lake(spark, data_dir).path(CITY_ARCHIVES.name)
    sheets = archives.unpack_sheets(read_city_archives(spark, archives_path))
    return results.find_vote_discrepancies(results.build_from_sheets(sheets))


def city_turnout_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's turnout from its in-person and postal total rows."""
    return jobs.publish_city_turnout(
        spark, data_dir, create_scratch_folder(spark, "cities")
    )


def city_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city electorate and voter totals that are missing or differ from the precinct sum."""
    return areas.reconcile_totals(
        areas.extract_city_rows(read_table(spark, data_dir, TURNOUT_SOURCES))
    )


def city_area_code_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return area numbers that map to more than one precinct type within a city."""
    return areas.find_ambiguous_area_numbers(
        areas.extract_city_rows(read_table(spark, data_dir, TURNOUT_SOURCES))
    )


def city_area_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum eligible and actual voters by city, area type and precinct type."""
    return areas.sum_by_area_codes(
        areas.extract_city_rows(read_table(spark, data_dir, TURNOUT_SOURCES))
    )


def largest_city_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 city areas by eligible voters."""
    return areas.rank_largest_areas(
        areas.extract_city_rows(read_table(spark, data_dir, TURNOUT_SOURCES))
    )
