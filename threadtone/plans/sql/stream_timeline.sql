-- uses: first_messages, text_scores
SELECT published_at::DATE AS comment_date, sentiment_label, count(*) AS comment_count
FROM first_messages JOIN text_scores USING (raw_text)
WHERE comment_date >= DATE '2025-07-01'
GROUP BY ALL
