-- uses: scored_comments
SELECT category, sentiment_label, count(*) AS comment_count
FROM scored_comments
WHERE category IS NOT NULL
GROUP BY ALL
