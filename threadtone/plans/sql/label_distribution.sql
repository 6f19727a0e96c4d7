-- uses: scored_comments
SELECT sentiment_label, count(*) AS comment_count FROM scored_comments GROUP BY sentiment_label
