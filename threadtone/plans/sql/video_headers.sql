WITH latest AS (
    SELECT
        video_id,
        CASE WHEN http_status = 403 THEN 'denied'
             WHEN http_status IS NULL OR http_status <> 200 THEN 'error'
             WHEN coalesce(len(video_items), 0) = 0 THEN 'not_found' ELSE 'ok' END AS status,
        if(status = 'ok', video_items[1], NULL) AS item
    FROM video_responses
    QUALIFY response_id = max(response_id) OVER (PARTITION BY video_id)
)
SELECT
    video_id, status,
    item.snippet.title AS video_title,
    item.snippet.channel_title AS channel_title,
    item.snippet.default_audio_language AS audio_language,
    try_strptime(
        regexp_extract(item.snippet.published_at, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
        '%Y-%m-%dT%H:%M:%SZ'
    ) AS uploaded_at,
    item.stats.view_count AS view_count,
    item.stats.like_count AS like_count
FROM latest
