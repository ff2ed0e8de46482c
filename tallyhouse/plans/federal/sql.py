"""DuckDB SQL queries for federal election results, run against views named after the input tables."""

FEDERAL_SUMMARY_SQL = """
SELECT election_year AS wahljahr, stimme AS stimmenart, gruppenname AS wahlvorschlag,
    anzahl AS stimmen, prozent AS stimmen_pct, vorpanzahl AS vorperiode_stimmen,
    vorpprozent AS vorperiode_pct, diffprozentpkt AS veraenderung_prozentpunkte
FROM federal_results WHERE gebietsart = 'Bund' AND stimme IN (1, 2)
"""

FEDERAL_TURNOUT_PIVOT_SQL = """
SELECT election_year AS wahljahr, gebietsart AS gebietstyp, gebietsnummer,
    max(anzahl) FILTER (gruppenname = 'Wahlberechtigte') AS wahlberechtigte,
    max(anzahl) FILTER (gruppenname = 'Wählende') AS waehler,
    max(anzahl) FILTER (gruppenname = 'Gültige' AND stimme = 1) AS gueltige_erststimmen,
    max(anzahl) FILTER (gruppenname = 'Ungültige' AND stimme = 1) AS ungueltige_erststimmen,
    max(anzahl) FILTER (gruppenname = 'Gültige' AND stimme = 2) AS gueltige_zweitstimmen,
    max(anzahl) FILTER (gruppenname = 'Ungültige' AND stimme = 2) AS ungueltige_zweitstimmen
FROM federal_results WHERE gruppenart = 'System-Gruppe' GROUP BY ALL
"""

FEDERAL_KEY_DUPLICATES_SQL = """
SELECT election_year, gebietsart, gebietsnummer, stimme, gruppenname, count(*) AS row_count,
    count(DISTINCT federal_results) AS version_count,
    min(anzahl) AS min_anzahl, max(anzahl) AS max_anzahl
FROM federal_results GROUP BY ALL HAVING row_count > 1
"""

FEDERAL_ROLLUP_RECONCILE_SQL = """
WITH figures AS (
    SELECT election_year, gebietsart, gebietsnummer, gruppenname, stimme, max(anzahl) AS published,
        list(lower(ueggebietsart) || ' ' || ueggebietsnummer) AS parents
    FROM federal_results WHERE anzahl IS NOT NULL AND gebietsnummer IS NOT NULL GROUP BY ALL
)
SELECT *, published - child_sum AS difference
FROM (
    SELECT parent.* EXCLUDE (parents), count(child.published) AS child_count,
        coalesce(sum(child.published), 0)::BIGINT AS child_sum
    FROM figures parent
    LEFT JOIN (SELECT *, unnest(list_distinct(parents)) AS parent_area FROM figures) child
        ON child.election_year = parent.election_year
        AND child.gruppenname IS NOT DISTINCT FROM parent.gruppenname
        AND child.stimme IS NOT DISTINCT FROM parent.stimme
        AND child.parent_area = lower(parent.gebietsart) || ' ' || parent.gebietsnummer
    WHERE parent.gebietsart IN ('Land', 'Bund')
    GROUP BY ALL
)
WHERE published <> child_sum
"""

DISTRICT_PARTY_VOTES_SQL = """
SELECT election_year AS wahljahr, ueggebietsnummer AS region_id, gebietsnummer,
    gruppenname AS partei,
    max(anzahl) FILTER (stimme = 1) AS first_votes, max(anzahl) FILTER (stimme = 2) AS second_votes
FROM federal_results
WHERE gebietsart = 'Wahlkreis' AND gruppenart = 'Partei'
    AND gebietsnummer IS NOT NULL AND gruppenname IS NOT NULL
GROUP BY ALL
"""

TICKET_SPLITTING_SQL = f"""
SELECT wahljahr, region_id, partei, count(*) AS district_count,
    sum(first_votes)::BIGINT AS erststimmen, sum(second_votes)::BIGINT AS zweitstimmen,
    sum(abs(first_votes - second_votes))::BIGINT AS split_votes,
    count(*) FILTER (first_votes > second_votes) AS candidate_ahead
FROM ({DISTRICT_PARTY_VOTES_SQL})
WHERE first_votes IS NOT NULL AND second_votes IS NOT NULL
GROUP BY ALL
"""

SEAT_ALLOCATION_SQL = f"""
WITH lists AS (
    SELECT DISTINCT wahljahr, region_id, partei,
        sum(second_votes) OVER (PARTITION BY wahljahr, region_id, partei)::BIGINT AS stimmen,
        sum(second_votes) OVER region AS all_votes,
        2 * count(DISTINCT gebietsnummer) OVER region AS house_size
    FROM ({DISTRICT_PARTY_VOTES_SQL})
    WHERE second_votes > 0 AND region_id IS NOT NULL
    WINDOW region AS (PARTITION BY wahljahr, region_id)
), won AS (
    SELECT wahljahr, region_id, partei, seat
    FROM (SELECT *, unnest(range(house_size)) AS seat FROM lists WHERE stimmen * 20 >= all_votes)
    QUALIFY row_number() OVER (PARTITION BY wahljahr, region_id
        ORDER BY stimmen / (2 * seat + 1) DESC, stimmen DESC, partei) <= house_size
)
SELECT wahljahr, region_id, partei, stimmen, count(seat) AS seats
FROM lists LEFT JOIN won USING (wahljahr, region_id, partei)
GROUP BY ALL
"""

FEDERAL_PREVIOUS_RECONCILE_SQL = """
WITH figures AS (
    SELECT election_year, gebietsart, gebietsnummer, gruppenname, stimme,
        max(anzahl) AS anzahl, max(vorpanzahl) AS quoted
    FROM federal_results GROUP BY ALL
), pairs AS (
    SELECT now.* EXCLUDE (anzahl, quoted), before.election_year AS previous_year,
        before.anzahl AS published, now.quoted
    FROM figures now JOIN figures before
        ON before.gebietsart IS NOT DISTINCT FROM now.gebietsart
        AND before.gebietsnummer = now.gebietsnummer AND before.gruppenname = now.gruppenname
        AND before.stimme IS NOT DISTINCT FROM now.stimme
    WHERE before.election_year = (
        SELECT max(election_year) FROM federal_results WHERE election_year < now.election_year)
)
SELECT *, quoted - published AS difference FROM pairs WHERE quoted <> published
"""

FEDERAL_WINNER_CHECK_SQL = """
SELECT election_year, gebietsnummer, gruppenname AS leader, anzahl AS leader_votes,
    max(gewaehlt) OVER district AS declared, gruppenname = declared AS confirmed
FROM federal_results
WHERE gebietsart = 'Wahlkreis' AND gruppenart <> 'System-Gruppe' AND stimme = 1
    AND gebietsnummer IS NOT NULL AND gruppenname IS NOT NULL AND anzahl IS NOT NULL
WINDOW district AS (PARTITION BY election_year, gebietsnummer)
QUALIFY row_number() OVER (
    district ORDER BY anzahl DESC, gruppenname IS DISTINCT FROM gewaehlt, gruppenname) = 1
"""
