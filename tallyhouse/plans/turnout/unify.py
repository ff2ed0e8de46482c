"""Map the turnout sources to the standard schema and union them.

To add a source, declare its fields in the input table definitions and add its mapping here.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from tallyhouse.operators.conform import build_projection, require_same_schema
from tallyhouse.sources.tables import AREA_TURNOUT

# gebietstyp values for an in-person voting precinct and a state-level subtotal.
PRECINCT = "Wahlbezirk"
SUBTOTAL = "Land"


@dataclass(frozen=True)
class SourceMapping:
    """Column mapping from one source to the standard schema. Unmapped columns are null.

    ``fields`` maps standard columns to source fields and ``constants`` maps them to literals.
    ``coded`` maps columns pivoted from multiple rows to a (source field, code) pair: each takes
    the maximum of that field over the area's rows where ``code_field`` equals the code.
    """

    fields: Mapping[str, str]
    constants: Mapping[str, str] = field(default_factory=dict)
    code_field: str | None = None
    coded: Mapping[str, tuple[str, str]] = field(default_factory=dict)


SOURCE_MAPPINGS = {
    "st2021": SourceMapping(
        {
            "wahlkreis_id": "wahlkreisnr",
            "wahlkreis_name": "wahlkreisname",
            "gemeinde_id": "gemeindeschluessel",
            "gemeinde_name": "gemeindename",
            "wahlbezirk_id": "wahlbezirk_nr",
            "wahlbezirk_name": "wahlbezirk_name",
            "gebietstyp": "wahllokalart",
            "wahlberechtigte": "wahlberechtigte_insgesamt",
            "waehler": "waehler_insgesamt",
            "gueltige_erststimmen": "gueltige_erststimmen",
            "ungueltige_erststimmen": "ungueltige_erststimmen",
            "gueltige_zweitstimmen": "gueltige_zweitstimmen",
            "ungueltige_zweitstimmen": "ungueltige_zweitstimmen",
        }
    ),
    "st2026": SourceMapping(
        {
            "wahlkreis_id": "wahlkreisnummer",
            "wahlkreis_name": "wahlkreisname",
            "gemeinde_id": "gemeindeschluessel",
            "gemeinde_name": "gemeindename",
            "wahlbezirk_id": "wahlbezirk",
            "wahlbezirk_name": "wahlbezirksname",
            "wahlberechtigte": "a_wahlberechtigte",
            "waehler": "b_waehler",
            "gueltige_erststimmen": "d_gueltige_erststimmen",
            "ungueltige_erststimmen": "c_ungueltige_erststimmen",
            "gueltige_zweitstimmen": "f_gueltige_zweitstimmen",
            "ungueltige_zweitstimmen": "e_ungueltige_zweitstimmen",
        },
        constants={"gebietstyp": PRECINCT},
    ),
    "hh2020": SourceMapping(
        {
            "wahlkreis_name": "wahlkreis",
            "gemeinde_name": "bezirk",
            "wahlbezirk_id": "wahlbezirk",
            "wahlberechtigte": "wahlberechtigte",
            "waehler": "waehlende",
        },
        constants={"gebietstyp": PRECINCT},
    ),
    "hh2025": SourceMapping(
        {
            "wahlkreis_name": "wahlkreis",
            "gemeinde_name": "stadtteil",
            "wahlbezirk_id": "erfassungsgebietsnummer",
            "gebietstyp": "erfassungsgebietsart",
            "wahlberechtigte": "wahlberechtigte_gesamt_a",
            "waehler": "waehler_gesamt_b",
        }
    ),
    "mv2021": SourceMapping(
        {
            "wahlkreis_id": "wahlkreis",
            "wahlkreis_name": "wahlkreisname",
            "gemeinde_id": "gemeinde",
            "gemeinde_name": "gemeindename",
            "wahlbezirk_id": "wahlbezirk",
            "wahlbezirk_name": "wahlbezirksname",
            "wahlberechtigte": "wahlberechtigte",
            "waehler": "waehler",
        },
        constants={"gebietstyp": PRECINCT},
        code_field="erst_zweitstimme",
        coded={
            "gueltige_erststimmen": ("gueltige_stimmen_anzahl", "1"),
            "ungueltige_erststimmen": ("ungueltige_stimmen_anzahl", "1"),
            "gueltige_zweitstimmen": ("gueltige_stimmen_anzahl", "2"),
            "ungueltige_zweitstimmen": ("ungueltige_stimmen_anzahl", "2"),
        },
    ),
    "city": SourceMapping(
        {
            "gemeinde_name": "stadt",
            "wahlbezirk_id": "gebietsnummer",
            "gebietstyp": "stimmbezirksart",
            "wahlberechtigte": "wahlberechtigte",
            "waehler": "waehler",
        }
    ),
}


def union_sources(standard_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Union the rows already in the standard schema with the mapped rows of all other sources.

    Each source has one row per area and party. All sources are projected and deduplicated in one
    scan and one shuffle. Identical rows from different sources are preserved.
    """
    projections = {
        name: _build_projection(name, mapping)
        for name, mapping in SOURCE_MAPPINGS.items()
    }
    projected_dfs = {
        name: sources_df.select(columns) for name, columns in projections.items()
    }
    require_same_schema({"standard": standard_df, **projected_dfs})

    source_structs = [
        when(isnotnull(name), struct(lit(name).alias("source"), *columns))
        for name, columns in projections.items()
    ]
    mapped_df = sources_df.select(inline(array(*source_structs))).filter(
        isnotnull("source")
    )
    return standard_df.unionByName(_deduplicate_areas(mapped_df))


def _build_projection(source_name: str, mapping: SourceMapping) -> list[Column]:
    """Project the ``source_name`` struct to the standard schema; the scan prunes unused fields."""
    source = col(source_name)
    expressions = {
        **{column: column for column in ("wahljahr", "wahltyp", "bundesland")},
        **{
            column: source[source_field]
            for column, source_field in mapping.fields.items()
        },
        **{column: lit(value) for column, value in mapping.constants.items()},
        **{
            column: when(source[mapping.code_field] == code, source[source_field])
            for column, (source_field, code) in mapping.coded.items()
        },
    }
    return build_projection(AREA_TURNOUT.columns, expressions)


def _deduplicate_areas(df: DataFrame) -> DataFrame:
    """Group each source's rows by its non-pivoted columns, taking the max of each pivoted one."""
    group_keys, aggregations = ["source"], []
    for column in AREA_TURNOUT.columns:
        coded_sources = [
            name for name, mapping in SOURCE_MAPPINGS.items() if column in mapping.coded
        ]
        if coded_sources:
            group_keys.append(when(~col("source").isin(coded_sources), col(column)))
            aggregations.append(F.max(column).alias(column))
        else:
            group_keys.append(column)
    return df.groupBy(*group_keys).agg(*aggregations).select(*AREA_TURNOUT.columns)
