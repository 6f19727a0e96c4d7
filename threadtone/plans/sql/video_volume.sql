-- uses: scored_comments, video_titles
SELECT
    video_id, coalesce(min(title), video_id) AS title, min(category) AS category,
    count(*) AS comment_count, avg(sentiment_score) AS avg_score
FROM scored_comments LEFT JOIN video_titles USING (video_id)
GROUP BY video_id
