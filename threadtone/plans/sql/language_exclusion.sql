-- uses: video_headers
WITH letters AS (
    SELECT video_id,
           len(regexp_extract_all(text, '\p{L}')) AS any_script,
           len(regexp_extract_all(text, '[A-Za-z]')) AS in_ascii
    FROM stored_comments
)
SELECT
    video_id,
    nullif(lower(trim(split_part(min(audio_language), '-', 1), ' ')), '') AS declared_language,
    count(*) AS comment_count,
    count(*) FILTER (any_script > 0) AS worded_count,
    count(*) FILTER (any_script - in_ascii > in_ascii) AS foreign_count,
    coalesce(declared_language <> 'en', foreign_count > worded_count / 2) AS excluded
FROM letters LEFT JOIN video_headers USING (video_id)
GROUP BY video_id
