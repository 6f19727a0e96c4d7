-- uses: scored_comments, video_headers
SELECT
    category,
    ((epoch_us(published_at) - epoch_us(uploaded_at)) // 604800000000)::INT AS week_no,
    count(*) AS comment_count,
    count(DISTINCT video_id) AS video_count,
    avg(sentiment_score) AS avg_score,
    100 * avg((sentiment_label = 'negative')::INT) AS negative_pct
FROM scored_comments JOIN video_headers USING (video_id)
WHERE category IS NOT NULL AND published_at >= uploaded_at
GROUP BY ALL
