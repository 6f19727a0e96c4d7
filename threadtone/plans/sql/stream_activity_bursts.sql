-- uses: first_messages
WITH gaps AS (
    SELECT video_id, published_at,
           published_at > lag(published_at) OVER (PARTITION BY video_id ORDER BY published_at)
               + INTERVAL 24 HOURS AS starts_burst
    FROM first_messages
), numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY video_id ORDER BY published_at) AS burst
    FROM gaps
)
SELECT
    video_id, min(published_at) AS burst_start, max(published_at) AS burst_end,
    count(*) AS comment_count
FROM numbered
GROUP BY video_id, burst
