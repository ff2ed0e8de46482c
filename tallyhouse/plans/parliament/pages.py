"""Parse raw register pages and flatten them into the activity table and its two child tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, isnotnull, isnull, posexplode

from tallyhouse.functions.evaluation import first_match
from tallyhouse.functions.numbers import parse_integer
from tallyhouse.functions.times import parse_day, parse_instant
from tallyhouse.operators.documents import list_length, parse_documents
from tallyhouse.operators.quality import null_profile
from tallyhouse.sources.tables import (
    ACTIVITIES,
    ACTIVITY_DESCRIPTORS,
    ACTIVITY_PROCEDURES,
    MONTH_PARTITION_COLUMNS,
    Table,
    struct_ddl,
    columns_of_type,
)

# The cleaned tables track row lineage. These columns read as null for rows written without them.
LINEAGE_COLUMNS = ("page_id", "position")
CLEANED_ACTIVITIES = replace(
    ACTIVITIES, columns={"page_id": "bigint", "position": "int", **ACTIVITIES.columns}
)
CLEANED_DESCRIPTORS = replace(
    ACTIVITY_DESCRIPTORS, columns={"page_id": "bigint", **ACTIVITY_DESCRIPTORS.columns}
)
CLEANED_PROCEDURES = replace(
    ACTIVITY_PROCEDURES, columns={"page_id": "bigint", **ACTIVITY_PROCEDURES.columns}
)
CLEANED_TABLES = (CLEANED_ACTIVITIES, CLEANED_DESCRIPTORS, CLEANED_PROCEDURES)

# Document schema. Scalars are read as strings so a malformed value does not affect other fields.
DOCUMENT_FIELDS = {
    **columns_of_type(
        "string", "id", "person_id", "wahlperiode", "datum", "aktualisiert"
    ),
    **columns_of_type("string", "aktivitaetsart", "dokumentart", "titel"),
    "fundstelle": """struct<
        id: string, dokumentnummer: string, drucksachetyp: string, herausgeber: string,
        datum: string, verteildatum: string, pdf_url: string, frage_nummer: string,
        urheber: array<string>>""",
    "deskriptor": "array<struct<name: string, typ: string>>",
    "vorgangsbezug": """array<struct<
        id: string, titel: string, vorgangsposition: string, vorgangstyp: string>>""",
}

# Source array for each child table. Struct field order must match the table's column order.
CHILD_ARRAY_FIELDS = {
    CLEANED_DESCRIPTORS.name: "deskriptor",
    CLEANED_PROCEDURES.name: "vorgangsbezug",
}


def parse_pages(
    pages: DataFrame, fields: dict[str, str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Parse each page's body into ``document``, using ``fields`` as the schema of its documents."""
    return parse_documents(pages, f"struct<documents: array<{struct_ddl(fields)}>>")


def get_child_fields(table: Table) -> dict[str, str]:
    """Return the subset of the document schema needed to populate a child table."""
    return {
        name: DOCUMENT_FIELDS[name] for name in ("id", CHILD_ARRAY_FIELDS[table.name])
    }


def unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that yield no documents, with the failure reason."""
    failure_conditions = {
        "no_month_folder": isnotnull("file") & isnull("folder_month"),
        "invalid_json": isnull("document"),
        "no_documents": list_length("document.documents") == 0,
    }
    reason = first_match(failure_conditions).alias("problem")
    return parsed.select("page_id", *MONTH_PARTITION_COLUMNS, reason, "file").filter(
        isnotnull("problem")
    )


def documents(parsed: DataFrame) -> DataFrame:
    """Explode pages into one row per document with lineage, keeping all duplicates and versions."""
    exploded = parsed.select(
        "*", posexplode("document.documents").alias("position", "entry")
    )
    return exploded.select(*LINEAGE_COLUMNS, *MONTH_PARTITION_COLUMNS, "entry.*")


def extract_table_rows(parsed: DataFrame, table: Table) -> DataFrame:
    """Extract the rows for one cleaned table from parsed pages."""
    docs = documents(parsed)
    return (
        extract_child_rows(docs, table)
        if table.name in CHILD_ARRAY_FIELDS
        else extract_activity_rows(docs)
    )


def extract_activity_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten and cast documents to the activity schema, appending ``extra_columns``."""
    return docs.select(
        *LINEAGE_COLUMNS,
        "id",
        "person_id",
        parse_integer(col("wahlperiode")).try_cast("int").alias("wahlperiode"),
        parse_day(col("datum")).alias("datum"),
        parse_instant(col("aktualisiert")).alias("aktualisiert"),
        "aktivitaetsart",
        "dokumentart",
        "titel",
        col("fundstelle.id").alias("fundstelle_id"),
        "fundstelle.dokumentnummer",
        "fundstelle.drucksachetyp",
        "fundstelle.herausgeber",
        parse_day(col("fundstelle.datum")).alias("fundstelle_datum"),
        parse_day(col("fundstelle.verteildatum")).alias("verteildatum"),
        "fundstelle.pdf_url",
        "fundstelle.frage_nummer",
        "fundstelle.urheber",
        *MONTH_PARTITION_COLUMNS,
        *extra_columns,
    )


def extract_child_rows(docs: DataFrame, table: Table) -> DataFrame:
    """Explode documents into one child table row per descriptor or procedure link."""
    child_rows = docs.select(
        "page_id",
        "id",
        inline(CHILD_ARRAY_FIELDS[table.name]),
        *MONTH_PARTITION_COLUMNS,
    )
    return child_rows.toDF(*table.columns)


def profile_fields(pages: DataFrame) -> DataFrame:
    """Count missing or null values for each document field, per month partition."""
    parsed = parse_pages(pages, columns_of_type("string", *DOCUMENT_FIELDS))
    profile = null_profile(
        documents(parsed).drop(*LINEAGE_COLUMNS), by=MONTH_PARTITION_COLUMNS
    )
    return profile.select(
        *MONTH_PARTITION_COLUMNS,
        col("column_name").alias("field_name"),
        col("row_count").alias("document_count"),
        "null_count",
    )
