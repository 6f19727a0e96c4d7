-- uses: utc_comments
WITH calendar AS (
    SELECT category,
           unnest(generate_series(min(comment_date), max(comment_date), INTERVAL 1 DAY))::DATE
               AS comment_date
    FROM utc_comments
    WHERE category IS NOT NULL
    GROUP BY category
), daily AS (
    SELECT category, comment_date, count(comment_id) AS comment_count
    FROM calendar LEFT JOIN utc_comments USING (category, comment_date)
    GROUP BY ALL
)
SELECT
    *,
    if(count(*) OVER earlier = 7, avg(comment_count) OVER earlier, NULL) AS baseline_mean,
    if(count(*) OVER earlier = 7, stddev_samp(comment_count) OVER earlier, NULL) AS baseline_sd,
    coalesce(comment_count - baseline_mean - 2 * baseline_sd > 1e-9, false) AS is_spike,
    comment_count = 0 AS is_quiet
FROM daily
WINDOW earlier AS (
    PARTITION BY category ORDER BY comment_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
