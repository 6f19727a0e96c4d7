-- uses: scored_comments
SELECT
    category,
    count(*) AS comment_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    count(DISTINCT video_id) AS video_count,
    comment_count / video_count AS comments_per_video,
    avg(sentiment_score) AS avg_score
FROM scored_comments
WHERE category IS NOT NULL
GROUP BY category
