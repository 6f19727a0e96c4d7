-- uses: screened_comments
SELECT
    ['category_label', 'category', 'label', 'total'][grouping(category, sentiment_label) + 1] AS grain,
    category, sentiment_label,
    count(*) AS comment_count,
    count(DISTINCT video_id) AS video_count,
    100 * count(*) / nullif(max(count(*)) OVER (), 0) AS share_pct,
    avg(sentiment_score) AS avg_score
FROM screened_comments
WHERE NOT (is_spam OR excluded OR off_period)
GROUP BY CUBE (category, sentiment_label)
