"""Names and explicit schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their Spark SQL types, and partition columns.

    An explicit schema avoids an inference pass, preserves partition column types, and allows
    reading an empty table. String partition values may be empty but not null.
    """

    name: str
    columns: Mapping[str, str]
    split_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    """Declare several columns of the same type."""
    return dict.fromkeys(names, data_type)


def struct_ddl(columns: Mapping[str, str]) -> str:
    """Return the DDL string for a struct with the given fields."""
    return f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in columns.items())}>"


MONTH_PARTITION_COLUMNS = ("folder_year", "folder_month")

# Eligible voters, actual voters, and the valid and invalid first and second votes.
TURNOUT_MEASURES = (
    "wahlberechtigte",
    "waehler",
    "gueltige_erststimmen",
    "ungueltige_erststimmen",
    "gueltige_zweitstimmen",
    "ungueltige_zweitstimmen",
)

VIDEO_BATCHES = Table(
    "video_batches",
    {
        "batch_id": "bigint",
        "feed_id": "bigint",
        "fetched_at": "timestamp",
        "body": "string",
    },
)

VIDEO_SNAPSHOTS = Table(
    "video_snapshots",
    {
        **columns_of_type("string", "video_id", "title", "channel_id", "channel_title"),
        "published_at": "timestamp",
        **columns_of_type("bigint", "view_count", "like_count", "comment_count"),
        "fetched_at": "timestamp",
    },
)

ACTIVITY_PAGES = Table(
    "activity_pages",
    {
        "page_id": "bigint",
        **columns_of_type("int", *MONTH_PARTITION_COLUMNS),
        "body": "string",
    },
    MONTH_PARTITION_COLUMNS,
)

ACTIVITIES = Table(
    "activities",
    {
        **columns_of_type("string", "id", "person_id"),
        "wahlperiode": "int",
        "datum": "date",
        "aktualisiert": "timestamp",
        **columns_of_type("string", "aktivitaetsart", "dokumentart", "titel"),
        **columns_of_type(
            "string", "fundstelle_id", "dokumentnummer", "drucksachetyp", "herausgeber"
        ),
        **columns_of_type("date", "fundstelle_datum", "verteildatum"),
        **columns_of_type("string", "pdf_url", "frage_nummer"),
        "urheber": "array<string>",
        **columns_of_type("int", *MONTH_PARTITION_COLUMNS),
    },
    MONTH_PARTITION_COLUMNS,
)

ACTIVITY_DESCRIPTORS = Table(
    "activity_descriptors",
    {
        **columns_of_type(
            "string", "activity_id", "descriptor_name", "descriptor_type"
        ),
        **columns_of_type("int", *MONTH_PARTITION_COLUMNS),
    },
    MONTH_PARTITION_COLUMNS,
)

ACTIVITY_PROCEDURES = Table(
    "activity_procedures",
    {
        **columns_of_type("string", "activity_id", "procedure_id", "procedure_title"),
        **columns_of_type("string", "procedure_position", "procedure_type"),
        **columns_of_type("int", *MONTH_PARTITION_COLUMNS),
    },
    MONTH_PARTITION_COLUMNS,
)

STATE_SHEETS = Table(
    "state_sheets",
    {
        "sheet_id": "bigint",
        "bundesland": "string",
        "wahljahr": "int",
        "parties": "array<string>",
        "body": "string",
    },
)

CITY_ARCHIVES = Table(
    "city_archives",
    {
        "archive_id": "bigint",
        "wahljahr": "int",
        "stadt": "string",
        "zip_bytes": "binary",
    },
)

_ELECTION_COLUMNS = {"wahljahr": "int", "wahltyp": "string", "bundesland": "string"}

AREA_TURNOUT = Table(
    "area_turnout",
    {
        **_ELECTION_COLUMNS,
        **columns_of_type(
            "string", "wahlkreis_id", "wahlkreis_name", "gemeinde_id", "gemeinde_name"
        ),
        **columns_of_type("string", "wahlbezirk_id", "wahlbezirk_name", "gebietstyp"),
        **columns_of_type("bigint", *TURNOUT_MEASURES),
    },
    ("bundesland", "wahljahr"),
)

# Source-specific turnout fields; party and vote count fields are appended to each below.
_SOURCE_FIELDS = {
    "st2021": {
        "wahlkreisnr": "bigint",
        "wahlkreisname": "string",
        "gemeindeschluessel": "bigint",
        **columns_of_type(
            "string", "gemeindename", "wahlbezirk_nr", "wahlbezirk_name", "wahllokalart"
        ),
        **columns_of_type("bigint", "wahlberechtigte_insgesamt", "waehler_insgesamt"),
        **columns_of_type("bigint", "gueltige_erststimmen", "ungueltige_erststimmen"),
        **columns_of_type("bigint", "gueltige_zweitstimmen", "ungueltige_zweitstimmen"),
    },
    "st2026": {
        **columns_of_type(
            "string", "wahlkreisnummer", "wahlkreisname", "gemeindeschluessel"
        ),
        **columns_of_type("string", "gemeindename", "wahlbezirk", "wahlbezirksname"),
        **columns_of_type("int", "a_wahlberechtigte", "b_waehler"),
        **columns_of_type("int", "d_gueltige_erststimmen", "c_ungueltige_erststimmen"),
        **columns_of_type(
            "int", "f_gueltige_zweitstimmen", "e_ungueltige_zweitstimmen"
        ),
    },
    "hh2020": {
        **columns_of_type("string", "wahlkreis", "bezirk"),
        **columns_of_type("bigint", "wahlbezirk", "wahlberechtigte", "waehlende"),
    },
    "hh2025": {
        **columns_of_type("string", "wahlkreis", "stadtteil"),
        **columns_of_type("string", "erfassungsgebietsnummer", "erfassungsgebietsart"),
        **columns_of_type("int", "wahlberechtigte_gesamt_a", "waehler_gesamt_b"),
    },
    "mv2021": {
        "wahlkreis": "bigint",
        "wahlkreisname": "string",
        "gemeinde": "bigint",
        "gemeindename": "string",
        "wahlbezirk": "bigint",
        "wahlbezirksname": "string",
        **columns_of_type("bigint", "wahlberechtigte", "waehler"),
        "erst_zweitstimme": "string",
        **columns_of_type(
            "bigint", "gueltige_stimmen_anzahl", "ungueltige_stimmen_anzahl"
        ),
    },
    "city": {
        **columns_of_type(
            "string",
            "stadt",
            "gebietsart_schluessel",
            "gebietsnummer",
            "stimmbezirksart",
        ),
        **columns_of_type("bigint", "wahlberechtigte", "waehler"),
        "stimmenart": "string",
    },
}

TURNOUT_SOURCES = Table(
    "turnout_sources",
    {
        **_ELECTION_COLUMNS,
        **{
            source: struct_ddl({**fields, "partei": "string", "stimmen": "bigint"})
            for source, fields in _SOURCE_FIELDS.items()
        },
    },
)

FEDERAL_RESULTS = Table(
    "federal_results",
    {
        "election_year": "int",
        **columns_of_type("string", "wahlart", "wahltag", "gebietsart"),
        "gebietsnummer": "bigint",
        **columns_of_type("string", "gebietsname", "ueggebietsart"),
        "ueggebietsnummer": "bigint",
        **columns_of_type("string", "gruppenart", "gruppenname"),
        "stimme": "int",
        "anzahl": "bigint",
        "prozent": "double",
        "vorpanzahl": "bigint",
        **columns_of_type("double", "vorpprozent", "diffprozent", "diffprozentpkt"),
        "gewaehlt": "string",
    },
    ("election_year",),
)

DISTRICT_SHARES = Table(
    "district_shares",
    {
        "wahljahr": "int",
        **columns_of_type("string", "partei", "wahlkreis_id", "wahlkreis_name"),
        **columns_of_type("double", "vote_share", "wahlbeteiligung_pct"),
    },
)
