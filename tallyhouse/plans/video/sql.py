"""DuckDB SQL equivalents of the video queries, run against views named after the input tables."""

from tallyhouse.plans.sql_text import cast_timestamp, cast_integer

CURRENT_VIDEOS_SQL = """
SELECT *, date_trunc('month', published_date)::DATE AS month_start
FROM (
    SELECT *,
        CASE WHEN view_count > 0
            THEN (coalesce(like_count, 0) + coalesce(comment_count, 0)) / view_count
        END AS engagement_rate,
        make_timestamp(epoch_us(published_at))::DATE AS published_date
    FROM video_snapshots
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1
)
"""

TOTAL_COLUMNS = """
    count(*) AS video_count, sum(view_count)::BIGINT AS total_views,
    sum(like_count)::BIGINT AS total_likes, sum(comment_count)::BIGINT AS total_comments
"""

ZERO_FILLED_TOTAL_COLUMNS = """
    count(*) AS video_count, coalesce(sum(view_count), 0)::BIGINT AS total_views,
    coalesce(sum(like_count), 0)::BIGINT AS total_likes,
    coalesce(sum(comment_count), 0)::BIGINT AS total_comments
"""

PARSED_BATCHES_SQL = """
SELECT batch_id, feed_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS document
FROM video_batches
"""

BATCH_ITEMS_SQL = f"""
SELECT batch_id, fetched_at, item_no,
    item ->> '$.id' AS video_id,
    item ->> '$.snippet.title' AS title,
    item ->> '$.snippet.channelId' AS channel_id,
    item ->> '$.snippet.channelTitle' AS channel_title,
    {cast_timestamp("item ->> '$.snippet.publishedAt'")} AS published_at,
    {cast_integer("item ->> '$.statistics.viewCount'")} AS view_count,
    {cast_integer("item ->> '$.statistics.likeCount'")} AS like_count,
    {cast_integer("item ->> '$.statistics.commentCount'")} AS comment_count
FROM (
    SELECT batch_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM (SELECT *, json_extract(document, '$.items[*]') AS items FROM ({PARSED_BATCHES_SQL}))
)
"""

VIDEO_BATCH_GATE_REPORT_SQL = f"""
SELECT batch_id, count(item_no) AS item_count,
    count(item_no) FILTER (video_id IS NULL) AS null_ids,
    count(item_no) FILTER (view_count < 0) AS negative_views,
    CASE WHEN any_value(json_type(document)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN item_count = 0 THEN 'empty'
        WHEN null_ids > 0 THEN 'null_id'
        WHEN negative_views > 0 THEN 'negative_views'
        ELSE 'accepted' END AS verdict
FROM ({PARSED_BATCHES_SQL}) LEFT JOIN ({BATCH_ITEMS_SQL}) USING (batch_id)
GROUP BY batch_id
"""

ACCEPTED_VIDEOS_SQL = f"""
SELECT * FROM ({BATCH_ITEMS_SQL})
QUALIFY bool_and(video_id IS NOT NULL AND coalesce(view_count, 0) >= 0) OVER (PARTITION BY batch_id)
"""

VIDEO_FEED_GAPS_SQL = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT feed_id, lag(fetched_at) OVER (PARTITION BY feed_id ORDER BY fetched_at) AS gap_start,
        fetched_at - INTERVAL 35 MINUTE AS gap_end
    FROM ({PARSED_BATCHES_SQL})
    WHERE json_type(document, '$.items') = 'ARRAY'
)
WHERE gap_end > gap_start
"""

VIDEO_CURRENT_UPSERT_SQL = f"""
WITH fetches AS (
    SELECT *, true AS stored FROM video_snapshots
    UNION ALL BY NAME
    SELECT *, false AS stored FROM ({ACCEPTED_VIDEOS_SQL})
)
SELECT * EXCLUDE (stored, batch_id, item_no),
    CASE WHEN bool_and(stored) OVER video THEN 'untouched'
        WHEN stored THEN 'stale'
        WHEN bool_or(stored) OVER video THEN 'updated'
        ELSE 'inserted' END AS action
FROM fetches
WINDOW video AS (PARTITION BY video_id)
QUALIFY row_number() OVER (
    PARTITION BY video_id ORDER BY fetched_at DESC, stored DESC, batch_id DESC, item_no DESC) = 1
"""

CHANNEL_SUMMARY_SQL = f"""
SELECT channel_id, channel_title, {ZERO_FILLED_TOTAL_COLUMNS}
FROM ({CURRENT_VIDEOS_SQL}) GROUP BY ALL
"""

VIDEO_METRICS_SQL = (
    f"SELECT * EXCLUDE (fetched_at, month_start) FROM ({CURRENT_VIDEOS_SQL})"
)

CHANNEL_METRICS_SQL = f"""
SELECT channel_id, channel_title, {TOTAL_COLUMNS},
    avg(view_count) AS avg_views, avg(engagement_rate) AS avg_engagement_rate
FROM ({CURRENT_VIDEOS_SQL}) GROUP BY ALL
"""

DAILY_VIDEO_METRICS_SQL = f"""
SELECT published_date, {TOTAL_COLUMNS}, avg(engagement_rate) AS avg_engagement_rate
FROM ({CURRENT_VIDEOS_SQL}) GROUP BY ALL ORDER BY published_date NULLS FIRST
"""

VIDEO_METRICS_PUBLISH_SQL = f"""
SELECT unnest(['video_metrics', 'channel_metrics', 'daily_video_metrics']) AS table_name,
    unnest([
        count(*), count(DISTINCT [channel_id, channel_title]), count(DISTINCT [published_date])
    ]) AS row_count,
    {ZERO_FILLED_TOTAL_COLUMNS}
FROM ({CURRENT_VIDEOS_SQL})
"""

TOP_CHANNELS_PER_MONTH_SQL = f"""
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY total_views DESC, channel_id)::INT AS rang,
    channel_id, video_count, total_views,
    100e0 * total_views / nullif(sum(total_views) OVER (PARTITION BY month_start), 0)
        AS view_share_pct
FROM (
    SELECT month_start, channel_id, {ZERO_FILLED_TOTAL_COLUMNS}
    FROM ({CURRENT_VIDEOS_SQL})
    WHERE channel_id IS NOT NULL AND month_start IS NOT NULL
    GROUP BY ALL
)
QUALIFY rang <= 10
"""

VIDEO_VIEW_GROWTH_SQL = """
SELECT *, views_gained / ((epoch_us(fetched_at) - epoch_us(previous_fetched_at)) / 3.6e9)
    AS views_per_hour
FROM (
    SELECT video_id, fetched_at, lag(fetched_at) OVER history AS previous_fetched_at,
        view_count, view_count - lag(view_count) OVER history AS views_gained
    FROM (SELECT DISTINCT video_id, fetched_at, view_count FROM video_snapshots)
    WHERE view_count IS NOT NULL
    WINDOW history AS (PARTITION BY video_id ORDER BY fetched_at)
)
WHERE previous_fetched_at IS NOT NULL
"""

CHANNEL_TITLE_HISTORY_SQL = """
WITH sightings AS (
    SELECT channel_id, fetched_at, max(channel_title) AS channel_title
    FROM video_snapshots WHERE channel_id IS NOT NULL AND channel_title IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at)
        - row_number() OVER (PARTITION BY channel_id, channel_title ORDER BY fetched_at) AS island
    FROM sightings
), runs AS (
    SELECT channel_id, channel_title, min(fetched_at) AS valid_from, count(*) AS fetch_count
    FROM islands GROUP BY channel_id, channel_title, island
)
SELECT channel_id, (row_number() OVER history)::INT AS version_no, channel_title, valid_from,
    lead(valid_from) OVER history AS valid_to, fetch_count
FROM runs WINDOW history AS (PARTITION BY channel_id ORDER BY valid_from)
"""

VIDEO_FEED_HEALTH_SQL = f"""
SELECT feed_id, make_timestamp(epoch_us(poll.fetched_at))::DATE AS poll_date,
    count(DISTINCT batch_id) AS poll_count,
    count(DISTINCT batch_id) FILTER (verdict <> 'accepted') AS rejected_polls,
    count(DISTINCT batch_id) FILTER (item_count >= 50) AS full_pages,
    count(video_id) AS accepted_items, count(DISTINCT video_id) AS video_count
FROM video_batches poll
JOIN ({VIDEO_BATCH_GATE_REPORT_SQL}) USING (batch_id)
LEFT JOIN ({ACCEPTED_VIDEOS_SQL}) USING (batch_id)
GROUP BY ALL
"""
