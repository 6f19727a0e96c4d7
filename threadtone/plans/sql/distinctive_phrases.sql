-- uses: report_phrases
WITH counts AS (
    SELECT video_id, phrase, count(*) AS comment_count,
           count(*) OVER (PARTITION BY phrase) AS video_count
    FROM report_phrases
    GROUP BY video_id, phrase
), weighted AS (
    SELECT *, comment_count * ln((SELECT count(DISTINCT video_id) FROM counts) / video_count) AS weight
    FROM counts
    WHERE comment_count >= 2
)
SELECT
    video_id,
    row_number() OVER (PARTITION BY video_id ORDER BY round(weight, 6) DESC, phrase)::INT
        AS phrase_rank,
    phrase, comment_count, video_count, weight
FROM weighted
QUALIFY phrase_rank <= 5
