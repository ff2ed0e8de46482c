"""DuckDB SQL equivalents of the city queries, over views named after the input tables."""

CITY_ROWS_SQL = (
    "SELECT wahljahr, bundesland, city.* FROM turnout_sources WHERE city IS NOT NULL"
)

CITY_TURNOUT_TOTAL_SQL = f"""
SELECT *, round(100e0 * waehler / nullif(wahlberechtigte, 0), 2) AS wahlbeteiligung_pct
FROM (
    SELECT bundesland, wahljahr, stadt,
        max(wahlberechtigte) FILTER (stimmbezirksart = '11') AS wahlberechtigte,
        max(waehler) FILTER (stimmbezirksart = '11') + max(waehler) FILTER (stimmbezirksart = '21')
            AS waehler
    FROM ({CITY_ROWS_SQL}) WHERE gebietsnummer = '162' GROUP BY ALL
)
"""

CITY_AREA_CODE_AMBIGUITY_SQL = f"""
SELECT wahljahr, bundesland, stadt, gebietsnummer,
    count(DISTINCT stimmbezirksart) AS anzahl_typen, count(*) AS row_count
FROM (
    SELECT DISTINCT * EXCLUDE (gebietsart_schluessel, stimmenart, partei, stimmen)
    FROM ({CITY_ROWS_SQL})
)
GROUP BY ALL HAVING anzahl_typen > 1
"""

CITY_AREA_TYPE_TOTALS_SQL = f"""
SELECT wahljahr, bundesland, stadt, gebietsart_schluessel, stimmbezirksart,
    count(*) AS row_count, count(DISTINCT gebietsnummer) AS gebiete,
    sum(wahlberechtigte)::BIGINT AS wahlberechtigte, sum(waehler)::BIGINT AS waehler
FROM (SELECT DISTINCT * EXCLUDE (stimmenart, partei, stimmen) FROM ({CITY_ROWS_SQL}))
GROUP BY ALL
"""

LARGEST_CITY_AREAS_SQL = f"""
SELECT row_number() OVER (ORDER BY wahlberechtigte DESC, waehler DESC,
    stadt, gebietsart_schluessel, gebietsnummer, stimmbezirksart)::INT AS rang, *
FROM (
    SELECT DISTINCT stadt, gebietsart_schluessel, gebietsnummer, stimmbezirksart,
        wahlberechtigte, waehler
    FROM ({CITY_ROWS_SQL})
)
QUALIFY rang <= 50
"""

CITY_TOTAL_RECONCILE_SQL = " UNION ALL ".join(f"""
    SELECT wahljahr, bundesland, stadt, stimmbezirksart, '{measure}' AS measure,
        max(figure) FILTER (is_total) AS published,
        count(*) FILTER (NOT is_total) AS precinct_count,
        (sum(figure) FILTER (NOT is_total))::BIGINT AS precinct_sum,
        published - precinct_sum AS difference,
        CASE WHEN precinct_count = count(*) THEN 'absent'
            WHEN published IS NULL THEN 'total_unstated'
            WHEN precinct_sum IS NULL THEN 'precincts_unstated' ELSE 'differs' END AS reason
    FROM (
        SELECT wahljahr, bundesland, city.stadt, city.stimmbezirksart, city.gebietsnummer,
            city.gebietsnummer IS NOT DISTINCT FROM '162' AS is_total, max(city.{measure}) AS figure
        FROM turnout_sources WHERE city IS NOT NULL GROUP BY ALL
    )
    GROUP BY wahljahr, bundesland, stadt, stimmbezirksart
    HAVING precinct_count = count(*) OR published IS DISTINCT FROM precinct_sum
    """ for measure in ("wahlberechtigte", "waehler"))
