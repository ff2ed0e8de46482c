"""DuckDB SQL for the vote share queries, run against views named after the input tables."""

from tallyhouse.plans.sql_text import round_half_up

PARTY_MEANS_SQL = """
SELECT wahljahr, partei, favg(vote_share) AS mean FROM district_shares GROUP BY ALL
"""

PARTY_MEAN_SHARE_SQL = f"""
SELECT wahljahr, partei, {round_half_up("mean")} AS avg_vote_share
FROM ({PARTY_MEANS_SQL}) ORDER BY 1, 3 DESC
"""

PARTY_SHARE_CHANGE_SQL = f"""
SELECT partei, 2022 AS wahljahr, {round_half_up("means[1]")} AS avg_vote_share,
    {round_half_up("means[2]")} AS previous_vote_share, {round_half_up("means[1] - means[2]")} AS change_pp
FROM (
    SELECT partei, list(mean ORDER BY wahljahr DESC) AS means
    FROM ({PARTY_MEANS_SQL}) WHERE wahljahr <= 2022 GROUP BY partei HAVING max(wahljahr) = 2022
)
ORDER BY 5 DESC
"""

PARTY_RANK_CHANGE_SQL = f"""
WITH standings AS (
    SELECT *, rank() OVER (PARTITION BY wahljahr ORDER BY mean DESC NULLS LAST)::INT AS place
    FROM ({PARTY_MEANS_SQL})
)
SELECT later.partei, {round_half_up("earlier.mean")} AS vote_share_2017,
    {round_half_up("later.mean")} AS vote_share_2022, earlier.place AS rank_2017,
    later.place AS rank_2022, earlier.place - later.place AS rank_change
FROM standings later
LEFT JOIN standings earlier ON earlier.partei = later.partei AND earlier.wahljahr = 2017
WHERE later.wahljahr = 2022
ORDER BY later.place
"""

PARTY_TOP_DISTRICTS_SQL = f"""
SELECT * EXCLUDE (wahlbeteiligung_pct) REPLACE ({round_half_up("vote_share")} AS vote_share)
FROM (
    SELECT *, (row_number() OVER strongest)::INT AS rang FROM district_shares
    WINDOW strongest AS (
        PARTITION BY partei, wahljahr ORDER BY vote_share DESC, wahlkreis_id, wahlkreis_name)
    QUALIFY rang <= 3
)
ORDER BY wahljahr, partei NULLS FIRST, rang
"""

DISTRICT_SWING_CLASSES_SQL = f"""
SELECT partei, wahlkreis_id, wahlkreis_name, {round_half_up("earlier_share")} AS vote_share_2017,
    {round_half_up("vote_share")} AS vote_share_2022, {round_half_up("swing")} AS change_pp,
    CASE WHEN swing <> 0
        THEN if(abs(swing) >= 5, 'Starker ', 'Leichter ') || if(swing > 0, 'Gewinn', 'Verlust')
        ELSE 'Unverändert' END AS change_category
FROM (
    SELECT later.*, earlier.vote_share AS earlier_share,
        later.vote_share - earlier.vote_share AS swing
    FROM district_shares later JOIN district_shares earlier USING (partei, wahlkreis_id)
    WHERE later.wahljahr = 2022 AND earlier.wahljahr = 2017
)
ORDER BY swing DESC
"""

TURNOUT_SHARE_CORRELATION_SQL = """
SELECT wahljahr, partei, count(*) AS row_count,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
FROM (SELECT *, wahlbeteiligung_pct AS x, vote_share AS y FROM district_shares)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY wahljahr, partei
"""

SHARES_SERVING_VIEW_SQL = """
SELECT partei, wahlkreis_id, vote_share FROM district_shares WHERE wahljahr = 2022
"""

DISTRICT_VOLATILITY_SQL = """
WITH known AS (
    SELECT wahljahr, wahlkreis_id, partei, avg(vote_share) AS share
    FROM district_shares
    WHERE wahlkreis_id IS NOT NULL AND partei IS NOT NULL AND vote_share IS NOT NULL
    GROUP BY ALL
)
SELECT wahlkreis_id,
    sum(abs(coalesce(later.share, 0) - coalesce(earlier.share, 0))) / 2 AS volatility_pp,
    sum(earlier.share) ** 2 / nullif(sum(earlier.share ** 2), 0) AS effective_parties_2017,
    sum(later.share) ** 2 / nullif(sum(later.share ** 2), 0) AS effective_parties_2022
FROM (FROM known WHERE wahljahr = 2017) earlier
FULL JOIN (FROM known WHERE wahljahr = 2022) later USING (wahlkreis_id, partei)
GROUP BY wahlkreis_id HAVING count(earlier.share) > 0 AND count(later.share) > 0
"""

PARTY_NAME_VARIANTS_SQL = """
SELECT partei, row_count, first_value(partei) OVER alike AS usual_spelling,
    first_value(row_count) OVER alike AS usual_rows
FROM (SELECT partei, count(*) AS row_count FROM district_shares GROUP BY partei)
WINDOW alike AS (PARTITION BY lower(replace(partei, ' ', '')) ORDER BY row_count DESC, partei)
QUALIFY partei <> usual_spelling
"""
