-- uses: read_documents
WITH counts AS (
    SELECT file_name, count(comment_id) AS valid_comments, count(DISTINCT comment_id) AS distinct_ids
    FROM readable_documents LEFT JOIN read_documents USING (file_name)
    GROUP BY file_name
)
SELECT
    file_name,
    CASE WHEN document IS NULL THEN 'unreadable' WHEN len(comments) = 0 THEN 'empty' ELSE 'ok' END
        AS status,
    document ->> '$.video_id' AS video_id,
    try_cast(regexp_extract(document ->> '$.total_comments', '^-?\d+$') AS BIGINT) AS declared_comments,
    len(comments) AS entries,
    valid_comments,
    distinct_ids,
    if(document IS NULL, NULL, coalesce(file_name = video_id || '.json', false)) AS name_matches
FROM video_documents LEFT JOIN readable_documents USING (file_name) LEFT JOIN counts USING (file_name)
