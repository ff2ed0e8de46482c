"""DuckDB SQL for the parliament queries, run against views named after the input tables."""

PAGE_DOCUMENTS_SQL = """
SELECT page_id, folder_year, folder_month,
    unnest(documents) AS document, generate_subscripts(documents, 1) AS place
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.documents[*]') END AS documents
    FROM activity_pages
)
"""

ACTIVITY_DESCRIPTORS_EXTRACT_SQL = f"""
SELECT page_id, document ->> 'id' AS activity_id, child ->> 'name' AS descriptor_name,
    child ->> 'typ' AS descriptor_type, folder_year, folder_month
FROM (SELECT *, unnest(json_extract(document, '$.deskriptor[*]')) AS child
    FROM ({PAGE_DOCUMENTS_SQL}))
"""

ACTIVITY_PROCEDURES_EXTRACT_SQL = f"""
SELECT page_id, document ->> 'id' AS activity_id, child ->> 'id' AS procedure_id,
    child ->> 'titel' AS procedure_title, child ->> 'vorgangsposition' AS procedure_position,
    child ->> 'vorgangstyp' AS procedure_type, folder_year, folder_month
FROM (SELECT *, unnest(json_extract(document, '$.vorgangsbezug[*]')) AS child
    FROM ({PAGE_DOCUMENTS_SQL}))
"""

ACTIVITY_MONTH_RELOAD_SQL = f"""
WITH stored AS (
    SELECT 'activities' AS table_name, id, folder_year, folder_month FROM activities
    UNION ALL
    SELECT 'activity_descriptors', activity_id, folder_year, folder_month FROM activity_descriptors
    UNION ALL
    SELECT 'activity_procedures', activity_id, folder_year, folder_month FROM activity_procedures
), loaded AS (
    SELECT 'activities', document ->> 'id', folder_year, folder_month FROM ({PAGE_DOCUMENTS_SQL})
    UNION ALL
    SELECT 'activity_descriptors', activity_id, folder_year, folder_month
    FROM ({ACTIVITY_DESCRIPTORS_EXTRACT_SQL})
    UNION ALL
    SELECT 'activity_procedures', activity_id, folder_year, folder_month
    FROM ({ACTIVITY_PROCEDURES_EXTRACT_SQL})
)
SELECT table_name, folder_year, folder_month,
    count(*) AS row_count, count(DISTINCT id) AS activity_count
FROM (
    SELECT * FROM stored WHERE NOT (folder_year = 2020 AND folder_month = 11)
    UNION ALL
    SELECT * FROM loaded WHERE folder_year = 2020 AND folder_month = 11
)
GROUP BY ALL
"""

ACTIVITY_FIELD_PROFILE_SQL = f"""
SELECT folder_year, folder_month, field_name, count(*) AS document_count,
    count(*) FILTER ((document ->> field_name) IS NULL) AS null_count
FROM (
    SELECT *, unnest([
        'id', 'person_id', 'wahlperiode', 'datum', 'aktualisiert', 'aktivitaetsart',
        'dokumentart', 'titel', 'fundstelle', 'deskriptor', 'vorgangsbezug'
    ]) AS field_name
    FROM ({PAGE_DOCUMENTS_SQL})
)
GROUP BY ALL
"""

ACTIVITIES_CONSOLIDATE_SQL = """
SELECT id AS activity_id, * EXCLUDE (id, folder_year, folder_month),
    year(datum)::INT AS year, month(datum)::INT AS month
FROM activities
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY aktualisiert DESC NULLS LAST, folder_year DESC, folder_month DESC) = 1
"""

VALID_PARTITION_FILTER = "NOT (folder_year = 2019 AND folder_month = 5)"

DESCRIPTORS_CONSOLIDATE_SQL = f"""
SELECT DISTINCT activity_id, descriptor_name, descriptor_type, year, month
FROM activity_descriptors LEFT JOIN ({ACTIVITIES_CONSOLIDATE_SQL}) USING (activity_id)
WHERE {VALID_PARTITION_FILTER}
"""

PROCEDURES_CONSOLIDATE_SQL = f"""
SELECT DISTINCT activity_id, procedure_id, procedure_title, procedure_position, procedure_type,
    year, month
FROM activity_procedures LEFT JOIN ({ACTIVITIES_CONSOLIDATE_SQL}) USING (activity_id)
WHERE {VALID_PARTITION_FILTER}
"""

MONTHLY_ACTIVITY_SUMMARY_SQL = f"""
SELECT year, month, aktivitaetsart, dokumentart, count(*) AS anzahl_aktivitaeten
FROM ({ACTIVITIES_CONSOLIDATE_SQL}) GROUP BY ALL
"""

ACTIVITY_DUPLICATE_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, row_count, distinct_rows,
        row_count - distinct_rows AS exact_duplicates, distinct_rows - contents AS refiled_copies,
        repeated_keys
    FROM (SELECT
        (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (folder_year, folder_month) FROM {table}))
            AS contents,
        (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {key} HAVING count(*) > 1))
            AS repeated_keys)
    """
    for table, key in (
        ("activities", "id"),
        ("activity_descriptors", "activity_id, descriptor_name, descriptor_type"),
        ("activity_procedures", "activity_id, procedure_id, procedure_position"),
    )
)

ACTIVITY_VERSION_CHECK_SQL = """
WITH versions AS (
    SELECT id, count(*) AS different_versions
    FROM (SELECT DISTINCT * EXCLUDE (folder_month) FROM activities) GROUP BY id
)
SELECT id, count(*) AS row_count, different_versions, count(DISTINCT aktualisiert) AS update_count,
    list_sort(list(DISTINCT folder_year)) AS years, list_sort(list(DISTINCT folder_month)) AS months
FROM activities JOIN versions USING (id)
GROUP BY id, different_versions HAVING count(*) > 1
"""

ACTIVITY_ORPHAN_CHECK_SQL = f"""
SELECT table_name, folder_year, folder_month, count(*) AS row_count,
    count(*) FILTER (parent.activity_id IS NULL) AS orphan_rows,
    count(DISTINCT child.activity_id) FILTER (parent.activity_id IS NULL) AS orphan_ids,
    count(parent.activity_id) FILTER (datum IS NULL) AS undated_rows
FROM (
    SELECT 'activity_descriptors' AS table_name, activity_id, folder_year, folder_month
    FROM activity_descriptors
    UNION ALL
    SELECT 'activity_procedures', activity_id, folder_year, folder_month FROM activity_procedures
) child
LEFT JOIN ({ACTIVITIES_CONSOLIDATE_SQL}) parent ON parent.activity_id = child.activity_id
GROUP BY ALL
"""

TOP_TOPICS_PER_MONTH_SQL = f"""
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY activity_count DESC, descriptor_name)::INT
        AS rang,
    descriptor_name, activity_count
FROM (
    SELECT make_date(year, month, 1) AS month_start, descriptor_name,
        count(DISTINCT activity_id) AS activity_count
    FROM ({DESCRIPTORS_CONSOLIDATE_SQL})
    WHERE year IS NOT NULL AND descriptor_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY rang <= 5
"""

MEMBER_ACTIVITY_RANKING_SQL = f"""
SELECT wahlperiode, person_id, count(*) AS activity_count,
    count(DISTINCT aktivitaetsart) AS kind_count,
    count(DISTINCT year * 12 + month) AS active_months,
    min(datum) AS first_date, max(datum) AS last_date,
    rank() OVER (PARTITION BY wahlperiode ORDER BY count(*) DESC)::INT AS rang
FROM ({ACTIVITIES_CONSOLIDATE_SQL})
WHERE wahlperiode IS NOT NULL AND person_id IS NOT NULL
GROUP BY wahlperiode, person_id
"""

PROCEDURE_TIMELINES_SQL = f"""
WITH steps AS (
    SELECT procedure_id, person_id, datum,
        datum - lag(datum, 1, datum) OVER (PARTITION BY procedure_id ORDER BY datum NULLS LAST)
            AS pause
    FROM (
        SELECT DISTINCT procedure_id, activity_id FROM activity_procedures
        WHERE procedure_id IS NOT NULL AND {VALID_PARTITION_FILTER}
    )
    LEFT JOIN ({ACTIVITIES_CONSOLIDATE_SQL}) USING (activity_id)
)
SELECT procedure_id, count(*) AS activity_count, count(DISTINCT person_id) AS person_count,
    min(datum) AS first_date, max(datum) AS last_date,
    (max(datum) - min(datum))::INT AS duration_days, max(pause)::INT AS longest_pause_days
FROM steps GROUP BY procedure_id
"""

ACTIVITY_FOLDER_CHECK_SQL = """
WITH filings AS (
    SELECT folder_year, folder_month, date_trunc('month', datum)::DATE AS month_start,
        year(datum) <> folder_year OR month(datum) <> folder_month AS misfiled,
        count(*) OVER (PARTITION BY folder_year, folder_month, month_start) AS peers
    FROM activities
)
SELECT folder_year, folder_month, count(*) AS row_count,
    count(*) - count(month_start) AS undated_rows, count(*) FILTER (misfiled) AS misfiled_rows,
    100e0 * misfiled_rows / row_count AS misfiled_pct,
    first(month_start ORDER BY peers DESC, month_start) FILTER (misfiled) AS main_foreign_month
FROM filings GROUP BY folder_year, folder_month
"""

ORIGINATOR_MONTHLY_ACTIVITY_SQL = f"""
WITH credits AS (
    SELECT DISTINCT * FROM (
        SELECT activity_id, person_id, make_date(year, month, 1) AS month_start,
            unnest(urheber) AS urheber
        FROM ({ACTIVITIES_CONSOLIDATE_SQL})
    )
    WHERE month_start IS NOT NULL AND urheber IS NOT NULL
)
SELECT month_start, urheber, count(*) AS activity_count,
    count(*) FILTER (originators > 1) AS joint_count, count(DISTINCT person_id) AS person_count
FROM (SELECT *, count(*) OVER (PARTITION BY activity_id) AS originators FROM credits)
GROUP BY ALL
"""
