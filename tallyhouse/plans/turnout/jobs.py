"""Jobs that publish, summarize and repair turnout tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import duplicate_counts, null_profile, row_counts
from tallyhouse.plans.cities.areas import CITY_TURNOUT
from tallyhouse.plans.turnout import shifts, summary, unify
from tallyhouse.plans.turnout.summary import ELECTION_KEY
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.tables import AREA_TURNOUT, TURNOUT_SOURCES, Table

TURNOUT = Table("turnout", AREA_TURNOUT.columns, ELECTION_KEY)


def store_turnout(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Union all sources and write the standard turnout table, partitioned by state and year."""
    input_lake = Lake(spark, cleaned)
    turnout = unify.union_sources(
        input_lake.read(AREA_TURNOUT), input_lake.read(TURNOUT_SOURCES)
    )
    return Lake(spark, output).overwrite(TURNOUT.name, turnout, TURNOUT.split_by)


def publish_turnout(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Publish the standard turnout table, partitioned by state and year, with quality reports."""
    turnout = store_turnout(spark, cleaned, output)
    Lake(spark, output).report(
        TURNOUT.name,
        elections=row_counts(turnout, ELECTION_KEY),
        duplicates=duplicate_counts(turnout),
        nulls=null_profile(turnout),
    )
    return turnout


def publish_state_summary(spark: SparkSession, published: str) -> DataFrame:
    """Aggregate published turnout and city turnout by state election and write to the same lake."""
    lake = Lake(spark, published)
    turnout = lake.read(TURNOUT)
    lake.report(
        "state_summary", area_types=row_counts(turnout, [*ELECTION_KEY, "gebietstyp"])
    )
    state_summary = summary.summarize_by_state(turnout, lake.read(CITY_TURNOUT))
    return lake.overwrite("state_summary", state_summary, ["bundesland"])


def repair_turnout(
    spark: SparkSession, cleaned: str, output: str, any_shift: bool = False
) -> DataFrame:
    """Publish the standard-schema sources with column shifts repaired, and report repair counts.

    By default only the known one-column right shift is repaired; ``any_shift`` also searches for
    arbitrary shifts. The returned rows include repair metadata columns, which are not published.
    """
    lake = Lake(spark, output)
    repair = shifts.recover_unknown_shifts if any_shift else shifts.repair_right_shift
    flagged = repair(read_table(spark, cleaned, AREA_TURNOUT))
    lake.overwrite("repaired_turnout", flagged.select(*AREA_TURNOUT.columns))
    lake.report(
        "repaired_turnout",
        repaired_rows=row_counts(flagged.filter("repaired"), ELECTION_KEY),
    )
    return flagged
