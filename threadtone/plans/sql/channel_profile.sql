-- uses: scored_comments, video_headers
WITH videos AS (
    SELECT video_id, count(*) AS n, sum(sentiment_score) AS total FROM scored_comments GROUP BY ALL
)
SELECT
    channel_title,
    count(*) AS video_count,
    sum(n)::BIGINT AS comment_count,
    sum(total) / sum(n) AS avg_score,
    1000 * sum(n) FILTER (view_count > 0) / sum(view_count) FILTER (view_count > 0) AS per_1000_views
FROM videos JOIN video_headers USING (video_id)
WHERE channel_title IS NOT NULL
GROUP BY channel_title
