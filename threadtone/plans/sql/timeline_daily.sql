-- uses: scored_comments
SELECT comment_date, sentiment_label, count(*) AS comment_count
FROM scored_comments
WHERE comment_date >= DATE '2025-07-01'
GROUP BY ALL
