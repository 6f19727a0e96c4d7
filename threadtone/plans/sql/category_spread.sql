-- uses: scored_comments
WITH videos AS (
    SELECT category, video_id, avg(sentiment_score) AS score
    FROM scored_comments
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT
    category,
    count(*) AS video_count,
    first(video_id ORDER BY round(score, 9) DESC, video_id) AS best_video,
    first(score ORDER BY round(score, 9) DESC, video_id) AS best_score,
    first(video_id ORDER BY round(score, 9), video_id) AS worst_video,
    first(score ORDER BY round(score, 9), video_id) AS worst_score,
    best_score - worst_score AS spread
FROM videos
GROUP BY category
