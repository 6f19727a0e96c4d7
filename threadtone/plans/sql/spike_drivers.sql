-- uses: volume_spikes, report_phrases
WITH videos AS (
    SELECT category, comment_date, video_id AS top_video, count(*) AS video_comments
    FROM utc_comments
    GROUP BY category, comment_date, video_id
    QUALIFY row_number() OVER (PARTITION BY category, comment_date ORDER BY -count(*), video_id) = 1
), phrases AS (
    SELECT category, comment_date, phrase AS top_phrase, count(*) AS n
    FROM utc_comments JOIN report_phrases USING (comment_id)
    GROUP BY category, comment_date, phrase
    QUALIFY row_number() OVER (PARTITION BY category, comment_date ORDER BY -count(*), phrase) = 1
)
SELECT
    category, comment_date, comment_count, top_video, video_comments, top_phrase,
    coalesce(n, 0) AS phrase_comments
FROM volume_spikes
JOIN videos USING (category, comment_date)
LEFT JOIN phrases USING (category, comment_date)
WHERE is_spike
