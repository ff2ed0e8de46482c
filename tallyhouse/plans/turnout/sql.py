"""DuckDB SQL versions of the turnout queries, using views named after the input tables."""

from tallyhouse.plans.cities.sql import CITY_TURNOUT_TOTAL_SQL


def _source_subquery(name: str) -> str:
    columns = f"wahljahr, wahltyp, bundesland, {name}.*"
    return f"(SELECT {columns} FROM turnout_sources WHERE {name} IS NOT NULL)"


TURNOUT_UNIFY_SQL = f"""
SELECT * FROM area_turnout
UNION ALL
SELECT DISTINCT wahljahr, wahltyp, bundesland, wahlkreisnr::TEXT, wahlkreisname,
    gemeindeschluessel::TEXT, gemeindename, wahlbezirk_nr, wahlbezirk_name, wahllokalart,
    wahlberechtigte_insgesamt, waehler_insgesamt, gueltige_erststimmen, ungueltige_erststimmen,
    gueltige_zweitstimmen, ungueltige_zweitstimmen
FROM {_source_subquery("st2021")}
UNION ALL
SELECT DISTINCT wahljahr, wahltyp, bundesland, wahlkreisnummer, wahlkreisname,
    gemeindeschluessel, gemeindename, wahlbezirk, wahlbezirksname, 'Wahlbezirk',
    a_wahlberechtigte, b_waehler, d_gueltige_erststimmen, c_ungueltige_erststimmen,
    f_gueltige_zweitstimmen, e_ungueltige_zweitstimmen
FROM {_source_subquery("st2026")}
UNION ALL
SELECT DISTINCT wahljahr, wahltyp, bundesland, NULL, wahlkreis, NULL, bezirk, wahlbezirk::TEXT,
    NULL, 'Wahlbezirk', wahlberechtigte, waehlende, NULL, NULL, NULL, NULL
FROM {_source_subquery("hh2020")}
UNION ALL
SELECT DISTINCT wahljahr, wahltyp, bundesland, NULL, wahlkreis, NULL, stadtteil,
    erfassungsgebietsnummer, NULL, erfassungsgebietsart, wahlberechtigte_gesamt_a,
    waehler_gesamt_b, NULL, NULL, NULL, NULL
FROM {_source_subquery("hh2025")}
UNION ALL
SELECT wahljahr, wahltyp, bundesland, wahlkreis::TEXT, wahlkreisname, gemeinde::TEXT, gemeindename,
    wahlbezirk::TEXT, wahlbezirksname, 'Wahlbezirk', wahlberechtigte, waehler,
    max(gueltige_stimmen_anzahl) FILTER (erst_zweitstimme = '1'),
    max(ungueltige_stimmen_anzahl) FILTER (erst_zweitstimme = '1'),
    max(gueltige_stimmen_anzahl) FILTER (erst_zweitstimme = '2'),
    max(ungueltige_stimmen_anzahl) FILTER (erst_zweitstimme = '2')
FROM {_source_subquery("mv2021")} GROUP BY ALL
UNION ALL
SELECT DISTINCT wahljahr, wahltyp, bundesland, NULL, NULL, NULL, stadt, gebietsnummer, NULL,
    stimmbezirksart, wahlberechtigte, waehler, NULL, NULL, NULL, NULL
FROM {_source_subquery("city")}
"""

STATE_TURNOUT_SUMMARY_SQL = f"""
SELECT *, round(100e0 * waehler / nullif(wahlberechtigte, 0), 2) AS wahlbeteiligung_pct
FROM (
    SELECT bundesland, wahljahr, sum(COLUMNS('wahlberechtigte|waehler|stimmen'))::BIGINT
    FROM ({TURNOUT_UNIFY_SQL})
    WHERE bundesland <> 'Bayern'
        AND NOT (bundesland = 'Nordrhein-Westfalen' AND coalesce(wahlkreis_id, '0') = '0')
    GROUP BY bundesland, wahljahr
    UNION ALL BY NAME
    SELECT bundesland, wahljahr,
        sum(wahlberechtigte)::BIGINT AS wahlberechtigte, sum(waehler)::BIGINT AS waehler
    FROM ({CITY_TURNOUT_TOTAL_SQL})
    WHERE bundesland = 'Bayern' AND wahlberechtigte IS NOT NULL AND waehler IS NOT NULL
    GROUP BY bundesland, wahljahr
)
"""

TURNOUT_PARTITION_READ_SQL = """
SELECT * FROM area_turnout WHERE bundesland = 'Nordrhein-Westfalen' AND wahljahr = 2022
"""

TURNOUT_SHIFT_REPAIR_SQL = """
SELECT * REPLACE (
    if(repaired, waehler, wahlberechtigte) AS wahlberechtigte,
    if(repaired, gueltige_erststimmen, waehler) AS waehler,
    if(repaired, ungueltige_erststimmen, gueltige_erststimmen) AS gueltige_erststimmen,
    if(repaired, gueltige_zweitstimmen, ungueltige_erststimmen) AS ungueltige_erststimmen,
    if(repaired, ungueltige_zweitstimmen, gueltige_zweitstimmen) AS gueltige_zweitstimmen,
    if(repaired, NULL, ungueltige_zweitstimmen) AS ungueltige_zweitstimmen
)
FROM (
    SELECT *, (wahlberechtigte IS NULL AND waehler IS NOT NULL
        AND gueltige_erststimmen = ungueltige_erststimmen + gueltige_zweitstimmen) IS TRUE
        AS repaired
    FROM area_turnout
)
"""

COUNTED_PRECINCTS_SQL = """
SELECT DISTINCT * FROM area_turnout
WHERE wahlberechtigte IS NOT NULL AND waehler IS NOT NULL AND gebietstyp IS DISTINCT FROM 'Land'
"""

TURNOUT_ROLLUP_SQL = f"""
SELECT *, 100e0 * waehler / nullif(wahlberechtigte, 0) AS wahlbeteiligung_pct
FROM (
    SELECT CASE grouping(wahlkreis_id, gemeinde_id)
            WHEN 0 THEN 'gemeinde' WHEN 1 THEN 'wahlkreis' ELSE 'land' END AS area_level,
        bundesland, wahljahr, wahlkreis_id, gemeinde_id, count(*) AS row_count,
        sum(wahlberechtigte)::BIGINT AS wahlberechtigte, sum(waehler)::BIGINT AS waehler
    FROM ({COUNTED_PRECINCTS_SQL})
    GROUP BY bundesland, wahljahr, ROLLUP (wahlkreis_id, gemeinde_id)
)
"""

MUNICIPALITY_TURNOUT_CHANGE_SQL = f"""
SELECT *, lag(wahljahr) OVER history AS previous_year,
    lag(turnout_pct) OVER history AS previous_pct,
    turnout_pct - lag(turnout_pct) OVER history AS change_pp
FROM (
    SELECT bundesland, gemeinde_id, wahljahr,
        100e0 * sum(waehler) / nullif(sum(wahlberechtigte), 0) AS turnout_pct
    FROM ({COUNTED_PRECINCTS_SQL}) WHERE gemeinde_id IS NOT NULL GROUP BY ALL
)
WINDOW history AS (PARTITION BY bundesland, gemeinde_id ORDER BY wahljahr)
"""

TURNOUT_NULL_PROFILE_SQL = """
SELECT column_name, row_count - filled AS null_count, row_count
FROM (
    UNPIVOT (SELECT count(COLUMNS(*)), count(*) AS row_count FROM area_turnout)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
)
"""

TURNOUT_COVERAGE_SQL = """
SELECT bundesland, wahljahr, gebietstyp, count(*) AS row_count,
    count(DISTINCT wahlkreis_id) AS district_count,
    count(DISTINCT gemeinde_id) AS municipality_count,
    count(DISTINCT [wahlkreis_id, gemeinde_id, wahlbezirk_id]) AS area_count,
    sum(wahlberechtigte)::BIGINT AS wahlberechtigte, sum(waehler)::BIGINT AS waehler
FROM area_turnout GROUP BY ALL
"""

TURNOUT_BALANCE_RESIDUALS_SQL = """
SELECT waehler - (gueltige_erststimmen + ungueltige_erststimmen) AS check_erst,
    waehler - (gueltige_zweitstimmen + ungueltige_zweitstimmen) AS check_zweit,
    count(*) AS row_count
FROM (SELECT DISTINCT * FROM area_turnout) GROUP BY ALL ORDER BY row_count DESC
"""

PRECINCT_TURNOUT_OUTLIERS_SQL = """
WITH precincts AS (
    SELECT DISTINCT *, 100e0 * waehler / wahlberechtigte AS turnout_pct FROM area_turnout
    WHERE gebietstyp = 'Wahlbezirk' AND wahlberechtigte > 0 AND waehler IS NOT NULL
), centred AS (
    SELECT *, median(turnout_pct) OVER (PARTITION BY bundesland, wahljahr) AS median_pct
    FROM precincts
), spread AS (
    SELECT *, median(abs(turnout_pct - median_pct)) OVER (PARTITION BY bundesland, wahljahr)
        AS spread_pct
    FROM centred
)
SELECT bundesland, wahljahr, wahlkreis_id, gemeinde_id, wahlbezirk_id,
    turnout_pct, median_pct, spread_pct,
    CASE WHEN waehler > wahlberechtigte THEN 'above_100'
        WHEN turnout_pct - median_pct > 5 * spread_pct THEN 'high'
        WHEN median_pct - turnout_pct > 5 * spread_pct THEN 'low' END AS reason
FROM spread WHERE reason IS NOT NULL
"""

TURNOUT_AREA_DUPLICATES_SQL = f"""
SELECT wahljahr, wahltyp, bundesland, coalesce(wahlkreis_id, wahlkreis_name) AS wahlkreis,
    coalesce(gemeinde_id, gemeinde_name) AS gemeinde,
    coalesce(wahlbezirk_id, wahlbezirk_name) AS wahlbezirk, gebietstyp, count(*) AS row_count,
    count(DISTINCT area) AS version_count, min(waehler) AS min_waehler, max(waehler) AS max_waehler
FROM ({TURNOUT_UNIFY_SQL}) area
WHERE bundesland <> 'Bayern' AND NOT (bundesland = 'Nordrhein-Westfalen' AND wahlkreis_id = '0')
GROUP BY ALL HAVING count(*) > 1
"""
