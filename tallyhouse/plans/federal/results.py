"""Standardize published federal results and extract national totals and turnout per area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.conform import build_projection
from tallyhouse.operators.reshape import pivot_measures

# Codes used in the source data for area levels, group types and vote types.
NATION = "Bund"
REGION = "Land"
DISTRICT = "Wahlkreis"
PARTY, SYSTEM_GROUP = "Partei", "System-Gruppe"
FIRST_VOTE, SECOND_VOTE = 1, 2

# Standard schema mapping: (target column, data type, source column).
_STANDARD_COLUMNS = (
    ("wahljahr", "int", "election_year"),
    ("wahltyp", "string", "wahlart"),
    ("wahltag", "string", "wahltag"),
    ("gebietstyp", "string", "gebietsart"),
    ("gebiet_id", "string", "gebietsnummer"),
    ("gebiet_name", "string", "gebietsname"),
    ("uebergeordnetes_gebietstyp", "string", "ueggebietsart"),
    ("uebergeordnetes_gebiet_id", "string", "ueggebietsnummer"),
    ("gruppenart", "string", "gruppenart"),
    ("wahlvorschlag", "string", "gruppenname"),
    ("stimmenart", "int", "stimme"),
    ("stimmen", "bigint", "anzahl"),
    ("stimmen_pct", "double", "prozent"),
    ("vorperiode_stimmen", "bigint", "vorpanzahl"),
    ("vorperiode_pct", "double", "vorpprozent"),
    ("veraenderung_pct", "double", "diffprozent"),
    ("veraenderung_prozentpunkte", "double", "diffprozentpkt"),
    ("gewaehlt", "string", "gewaehlt"),
)

SUMMARY_KEY = ("wahljahr", "stimmenart", "wahlvorschlag")


def standardize_results(results: DataFrame) -> DataFrame:
    """Rename and cast the source columns to the standard schema, keeping all rows."""
    column_types = {name: dtype for name, dtype, _ in _STANDARD_COLUMNS}
    source_columns = {name: source for name, _, source in _STANDARD_COLUMNS}
    return results.select(build_projection(column_types, source_columns))


def filter_national_results(standardized: DataFrame) -> DataFrame:
    """Filter to each group's published national first and second votes, without aggregating."""
    is_vote = col("stimmenart").isin(FIRST_VOTE, SECOND_VOTE)
    return standardized.filter((col("gebietstyp") == NATION) & is_vote).select(
        *SUMMARY_KEY,
        "stimmen",
        "stimmen_pct",
        "vorperiode_stimmen",
        "vorperiode_pct",
        "veraenderung_prozentpunkte",
    )


def pivot_turnout_by_area(results: DataFrame) -> DataFrame:
    """Pivot each area's system group rows into the six measures of the state turnout table."""
    group_name = col("gruppenname")
    is_valid = group_name == "Gültige"
    is_invalid = group_name == "Ungültige"
    is_first_vote = col("stimme") == FIRST_VOTE
    is_second_vote = col("stimme") == SECOND_VOTE
    conditions = {
        "wahlberechtigte": group_name == "Wahlberechtigte",
        "waehler": group_name == "Wählende",
        "gueltige_erststimmen": is_valid & is_first_vote,
        "ungueltige_erststimmen": is_invalid & is_first_vote,
        "gueltige_zweitstimmen": is_valid & is_second_vote,
        "ungueltige_zweitstimmen": is_invalid & is_second_vote,
    }
    areas = pivot_measures(
        results.filter(col("gruppenart") == SYSTEM_GROUP),
        ["election_year", "gebietsart", "gebietsnummer"],
        {measure: ("anzahl", condition) for measure, condition in conditions.items()},
    )
    return areas.withColumnsRenamed(
        {"election_year": "wahljahr", "gebietsart": "gebietstyp"}
    )
