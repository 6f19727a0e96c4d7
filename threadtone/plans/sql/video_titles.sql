WITH titled AS (
    SELECT
        file_name[:-6] AS video_id,
        coalesce(CASE WHEN json_valid(body) THEN body ->> '$.video_title' END, video_id) AS title
    FROM video_documents
    WHERE ends_with(file_name, '.json')
)
SELECT
    *,
    if(length(title) <= 60, title, regexp_replace(title[:60], ' [^ ]*$', '') || '...') AS short_title
FROM titled
