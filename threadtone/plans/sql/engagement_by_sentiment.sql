-- uses: scored_comments
SELECT
    category, sentiment_label,
    count(*) AS comment_count,
    coalesce(sum(like_count), 0)::BIGINT AS total_likes,
    coalesce(sum(reply_count), 0)::BIGINT AS total_replies,
    avg(like_count) AS avg_likes,
    list(like_count ORDER BY like_count NULLS LAST)[(9 * count(like_count) + 9) // 10] AS p90_likes,
    100 * count(*) FILTER (reply_count > 0) / count(*) AS replied_pct
FROM scored_comments
WHERE category IS NOT NULL
GROUP BY category, sentiment_label
