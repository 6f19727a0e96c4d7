-- uses: scored_comments
WITH videos AS (
    SELECT count(*) AS n, avg(sentiment_score) AS score FROM scored_comments GROUP BY video_id
)
SELECT
    count(*) AS video_count,
    if(count(DISTINCT n) > 1 AND count(DISTINCT round(score, 9)) > 1, corr(n, score), NULL)
        AS corr_score,
    if(count(DISTINCT n) > 1 AND count(DISTINCT round(abs(score), 9)) > 1, corr(n, abs(score)), NULL)
        AS corr_intensity
FROM videos
