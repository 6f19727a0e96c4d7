-- uses: resume_full_run
WITH final AS (
    SELECT *, comment_id NOT IN (SELECT comment_id FROM stored_comments) AS is_new
    FROM resume_full_run
)
SELECT
    grouping(video_id) = 1 AS is_total,
    video_id,
    count(*) FILTER (is_new) AS processed,
    count(*) FILTER (sentiment_label = 'positive') AS positive,
    count(*) FILTER (sentiment_label = 'neutral') AS neutral,
    count(*) FILTER (sentiment_label = 'negative') AS negative
FROM fetch_outcomes LEFT JOIN final USING (video_id)
WHERE status = 'ok'
GROUP BY ROLLUP (video_id)
