-- uses: utc_comments
WITH calendar AS (
    SELECT video_id,
           unnest(generate_series(min(comment_date), max(comment_date) + 1, INTERVAL 1 DAY))::DATE
               AS comment_date
    FROM utc_comments
    GROUP BY video_id
), daily AS (
    SELECT video_id, comment_date, count(comment_id) AS n
    FROM calendar LEFT JOIN utc_comments USING (video_id, comment_date)
    GROUP BY ALL
), peaks AS (
    SELECT video_id, first(comment_date ORDER BY n DESC, comment_date) AS peak_date,
           max(n) AS peak_count
    FROM daily
    GROUP BY video_id
)
SELECT
    video_id, sum(n)::BIGINT AS comment_count, peak_date, peak_count,
    (min(comment_date) FILTER (comment_date > peak_date AND n * 10 < peak_count) - peak_date)::INT
        AS fade_days,
    100 * sum(n) FILTER (comment_date BETWEEN peak_date AND peak_date + 9) / sum(n) AS peak_share_pct
FROM daily JOIN peaks USING (video_id)
GROUP BY video_id, peak_date, peak_count
