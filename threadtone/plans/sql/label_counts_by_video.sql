-- uses: apply_analysis
SELECT video_id, sentiment_label, count(*) AS comment_count FROM apply_analysis GROUP BY ALL
