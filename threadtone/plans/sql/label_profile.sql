-- uses: scored_comments
SELECT
    sentiment_label,
    count(*) AS comment_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    avg(sentiment_score) AS avg_score,
    count(*) FILTER (abs(sentiment_score) > 0.7) AS extreme_count,
    100 * extreme_count / sum(count(*)) OVER () AS extreme_pct
FROM scored_comments
GROUP BY sentiment_label
