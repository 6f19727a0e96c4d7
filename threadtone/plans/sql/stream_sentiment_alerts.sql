-- uses: first_messages, text_scores
WITH windowed AS (
    SELECT video_id, sentiment_label,
           time_bucket(INTERVAL 6 HOURS, published_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM first_messages JOIN text_scores USING (raw_text)
)
SELECT
    video_id, window_start,
    count(*) AS comment_count,
    count(*) FILTER (sentiment_label = 'negative') AS negative_count,
    comment_count >= 5 AND negative_count >= comment_count / 2 AS is_alert
FROM windowed
GROUP BY video_id, window_start
