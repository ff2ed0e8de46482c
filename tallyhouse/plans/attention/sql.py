"""DuckDB SQL equivalents of the attention queries, over views named after the input tables."""

from tallyhouse.plans.parliament.sql import (
    ACTIVITIES_CONSOLIDATE_SQL,
    DESCRIPTORS_CONSOLIDATE_SQL,
)
from tallyhouse.plans.sql_text import round_half_up
from tallyhouse.plans.video.sql import CURRENT_VIDEOS_SQL


def _padded_words(text_expr: str) -> str:
    return rf"regexp_replace(' ' || lower({text_expr}) || ' ', '[^\pL\p{{Nd}}]+', ' ', 'g')"


POLITICAL_ACTIVITY_SERIES_SQL = f"""
SELECT *,
    100e0 * activity_count / nullif(avg(activity_count) OVER (), 0) AS bundestag_activity_index,
    100e0 * video_count / nullif(avg(video_count) OVER (), 0) AS youtube_activity_index,
    ln(1 + video_count) AS log_video_count
FROM (
    SELECT month_start, count(activity_id) AS activity_count,
        count(DISTINCT person_id) AS active_person_count,
        count(DISTINCT aktivitaetsart) AS activity_type_count, count(video_id) AS video_count,
        sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
        sum(comment_count)::BIGINT AS total_comments, avg(engagement_rate) AS avg_engagement_rate
    FROM (
        SELECT *, make_date(year, month, 1) AS month_start FROM ({ACTIVITIES_CONSOLIDATE_SQL})
        UNION ALL BY NAME
        SELECT * FROM ({CURRENT_VIDEOS_SQL})
    )
    WHERE month_start IS NOT NULL
    GROUP BY month_start
)
"""

ACTIVITY_INDICES_SQL = f"""
SELECT *, bundestag_activity_index AS parliament, youtube_activity_index AS video
FROM ({POLITICAL_ACTIVITY_SERIES_SQL})
"""

ACTIVITY_MONTHLY_CHANGE_SQL = f"""
SELECT month_start,
    {round_half_up("parliament")} AS bundestag_index,
    {round_half_up("parliament - lag(parliament) OVER earlier")} AS bundestag_change,
    {round_half_up("video")} AS youtube_index,
    {round_half_up("video - lag(video) OVER earlier")} AS youtube_change
FROM ({ACTIVITY_INDICES_SQL}) WINDOW earlier AS (ORDER BY month_start) ORDER BY 1
"""

ACTIVITY_MOVING_AVERAGE_SQL = f"""
SELECT month_start,
    {round_half_up("parliament")} AS bundestag_index,
    {round_half_up("avg(parliament) OVER recent")} AS bundestag_3m_avg,
    {round_half_up("video")} AS youtube_index,
    {round_half_up("avg(video) OVER recent")} AS youtube_3m_avg
FROM ({ACTIVITY_INDICES_SQL}) WINDOW recent AS (ORDER BY month_start ROWS 2 PRECEDING) ORDER BY 1
"""

TOP_PARLIAMENT_MONTHS_SQL = f"""
SELECT month_start, {round_half_up("parliament")} AS bundestag_activity_index,
    activity_count, active_person_count
FROM ({ACTIVITY_INDICES_SQL}) ORDER BY activity_count DESC, month_start LIMIT 5
"""

TOP_VIDEO_MONTHS_SQL = f"""
SELECT month_start, {round_half_up("video")} AS youtube_activity_index,
    video_count, total_views, total_likes, total_comments
FROM ({ACTIVITY_INDICES_SQL}) ORDER BY video_count DESC, month_start LIMIT 5
"""

TOPIC_VIDEO_ATTENTION_SQL = f"""
WITH topics AS (
    SELECT activity_id, {_padded_words("descriptor_name")} AS padded,
        make_date(year, month, 1) AS month_start
    FROM ({DESCRIPTORS_CONSOLIDATE_SQL}) WHERE padded <> ' '
), titles AS (
    SELECT video_id, month_start, {_padded_words("title")} AS words FROM ({CURRENT_VIDEOS_SQL})
)
SELECT trim(padded) AS topic, month_start,
    count(DISTINCT activity_id) AS activity_count, count(video_id) AS video_count
FROM (
    SELECT * FROM topics
    UNION ALL BY NAME
    SELECT * FROM titles JOIN (SELECT DISTINCT padded FROM topics) ON contains(words, padded)
)
WHERE month_start IS NOT NULL
GROUP BY ALL
"""

PARTY_VIDEO_ATTENTION_SQL = f"""
WITH parties AS (
    SELECT election_year AS wahljahr, gruppenname AS partei,
        {_padded_words("gruppenname")} AS padded, max(anzahl) AS zweitstimmen,
        max(try_strptime(wahltag, '%d.%m.%Y'))::DATE AS polling_day
    FROM federal_results
    WHERE gebietsart = 'Bund' AND gruppenart = 'Partei' AND stimme = 2 AND gruppenname IS NOT NULL
    GROUP BY ALL
)
SELECT wahljahr, partei, zweitstimmen, count(video_id) AS video_count,
    count(DISTINCT channel_id) AS channel_count, coalesce(sum(view_count), 0)::BIGINT AS total_views
FROM parties
LEFT JOIN (SELECT *, {_padded_words("title")} AS words FROM ({CURRENT_VIDEOS_SQL}))
    ON published_date BETWEEN polling_day - 90 AND polling_day - 1
    AND padded <> ' ' AND contains(words, padded)
GROUP BY ALL
"""

# A round trip through the export and the serving store must leave the data unchanged.
ACTIVITY_SERIES_SERVING_LOAD_SQL = POLITICAL_ACTIVITY_SERIES_SQL
