-- uses: scored_comments, video_headers
WITH videos AS (
    SELECT video_id, count(*) AS n, round(avg(sentiment_score::DECIMAL(9, 4)), 9) AS score
    FROM scored_comments
    GROUP BY video_id
), attributes AS (
    SELECT video_id, unnest(['view_count', 'like_count', 'uploaded_at']) AS attribute,
           unnest([view_count, like_count, epoch_us(uploaded_at)]) AS x
    FROM video_headers
), measures AS (
    SELECT video_id, unnest(['comment_count', 'avg_score']) AS measure, unnest([n, score]) AS y
    FROM videos
), ranks AS (
    SELECT
        attribute, measure,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS x,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y
    FROM attributes JOIN measures USING (video_id)
    WHERE attributes.x IS NOT NULL
    WINDOW by_x AS (PARTITION BY attribute, measure ORDER BY attributes.x),
           by_y AS (PARTITION BY attribute, measure ORDER BY measures.y)
), pairs AS (
    SELECT attribute, unnest(['comment_count', 'avg_score']) AS measure
    FROM (VALUES ('view_count'), ('like_count'), ('uploaded_at')) AS named(attribute)
)
SELECT
    attribute, measure, count(x) AS video_count,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS rank_corr
FROM pairs LEFT JOIN ranks USING (attribute, measure)
GROUP BY attribute, measure
