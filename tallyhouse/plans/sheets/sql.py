"""DuckDB SQL versions of the state sheet queries, using views named after the input tables."""

from tallyhouse.plans.sql_text import cast_integer

SHEET_HEADERS_SQL = r"""
SELECT *, string_split(lines[header_line], ';') AS header
FROM (
    SELECT *, list_position([starts_with(line, 'Wahl;') FOR line IN lines], true) AS header_line
    FROM (
        SELECT * EXCLUDE (body), regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS lines
        FROM state_sheets
    )
)
"""

SHEET_LINES_SQL = rf"""
SELECT * EXCLUDE (line), [
    CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    FOR cell IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
] AS cells
FROM (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM ({SHEET_HEADERS_SQL})
)
WHERE line_no > header_line AND regexp_matches(line, '\S')
"""

SHEET_VOTES_SQL = f"""
SELECT sheet_id, bundesland, wahljahr, line_no, list_no::INT AS list_no, partei, stimmenart,
    nullif(cells[1], '') AS wahl, nullif(cells[2], '') AS wahlkreis_id,
    nullif(cells[3], '') AS wahlkreis_name,
    {cast_integer("cells[list_position(header, letter || list_no)]")} AS stimmen,
    {cast_integer("cells[list_position(header, 'A')]")} AS eligible,
    {cast_integer("cells[list_position(header, 'B')]")} AS voters
FROM (
    SELECT *, unnest(['D', 'F']) AS letter, unnest(['Erststimme', 'Zweitstimme']) AS stimmenart
    FROM (
        SELECT *, unnest(parties) AS partei, generate_subscripts(parties, 1) AS list_no
        FROM ({SHEET_LINES_SQL})
    )
)
"""

DISTRICT_VOTES_SQL = f"""
SELECT * FROM ({SHEET_VOTES_SQL})
WHERE wahlkreis_id <> '0'
QUALIFY line_no = max(line_no) OVER (PARTITION BY sheet_id, wahlkreis_id)
"""

DISTRICT_VOTE_SHARES_SQL = f"""
SELECT sheet_id, bundesland, wahljahr, wahlkreis_id, wahlkreis_name, list_no, partei, stimmen,
    100e0 * stimmen / nullif(sum(stimmen) OVER (PARTITION BY sheet_id, line_no), 0) AS vote_share,
    100e0 * voters / nullif(eligible, 0) AS wahlbeteiligung_pct
FROM ({DISTRICT_VOTES_SQL})
WHERE stimmenart = 'Zweitstimme' AND stimmen IS NOT NULL
"""

PARTY_RESULTS_BY_STATE_SQL = f"""
SELECT *, 100e0 * stimmen
    / nullif(sum(stimmen) OVER (PARTITION BY bundesland, wahljahr, stimmenart), 0) AS stimmen_pct
FROM (
    SELECT bundesland, wahljahr, stimmenart, partei AS wahlvorschlag,
        sum(stimmen)::BIGINT AS stimmen, count(stimmen) AS district_count
    FROM ({DISTRICT_VOTES_SQL}) GROUP BY ALL
)
"""

DISTRICT_WINNERS_SQL = f"""
SELECT sheet_id, bundesland, wahljahr, wahlkreis_id, partei AS winner, stimmen AS winner_votes,
    lead(partei) OVER race AS runner_up, stimmen - lead(stimmen) OVER race AS margin,
    coalesce(stimmen = lead(stimmen) OVER race, false) AS tied
FROM ({DISTRICT_VOTES_SQL})
WHERE stimmenart = 'Erststimme' AND stimmen IS NOT NULL
WINDOW race AS (PARTITION BY sheet_id, line_no ORDER BY stimmen DESC, list_no)
QUALIFY row_number() OVER race = 1
"""

SHEET_CELL_AUDIT_SQL = f"""
WITH vote_cells AS (
    SELECT sheet_id, cell, trim(cell, ' ') IN ('', '-', 'x') AS blank, {cast_integer("cell")} AS number
    FROM (
        SELECT sheet_id, unnest(header) AS name, unnest(cells) AS cell FROM ({SHEET_LINES_SQL})
    )
    WHERE regexp_full_match(name, '[DF][0-9]+')
), line_counts AS (
    SELECT sheet_id, count(*) AS line_count FROM ({SHEET_LINES_SQL}) GROUP BY ALL
)
SELECT sheet_id, header_line, coalesce(line_count, 0) AS data_lines,
    count(number) AS number_cells,
    count(*) FILTER (blank) AS sentinel_cells,
    count(*) FILTER (NOT blank AND number IS NULL) AS bad_cells,
    count(vote_cells.sheet_id) - count(cell) AS absent_cells
FROM ({SHEET_HEADERS_SQL})
LEFT JOIN line_counts USING (sheet_id)
LEFT JOIN vote_cells USING (sheet_id)
GROUP BY ALL
"""

SHEET_HEADER_DRIFT_SQL = f"""
WITH headers AS (SELECT wahljahr, header FROM ({SHEET_HEADERS_SQL}) WHERE header IS NOT NULL)
SELECT wahljahr, column_name, count(place) AS sheets_with,
    count(*) - count(place) AS sheets_without,
    min(place) AS min_position, max(place) AS max_position
FROM (
    SELECT *, list_position(header, column_name) AS place
    FROM (
        SELECT *, unnest((SELECT list_distinct(flatten(list(header))) FROM headers)) AS column_name
        FROM headers
    )
)
WHERE column_name <> ''
GROUP BY ALL
"""

SHEET_TOTAL_RECONCILE_SQL = f"""
WITH totals AS (
    SELECT * FROM ({SHEET_VOTES_SQL}) WHERE wahlkreis_id = '0'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY sheet_id)
), districts AS (
    SELECT sheet_id, stimmenart, list_no, sum(stimmen) AS votes, count(*) - count(stimmen) AS gaps
    FROM ({DISTRICT_VOTES_SQL}) GROUP BY ALL
)
SELECT sheet_id, bundesland, wahljahr, stimmenart, list_no, partei AS wahlvorschlag,
    stimmen AS published, coalesce(votes, 0)::BIGINT AS district_sum,
    coalesce(gaps, 0) AS missing_districts, published - district_sum AS difference
FROM totals LEFT JOIN districts USING (sheet_id, stimmenart, list_no)
WHERE difference <> 0
"""
