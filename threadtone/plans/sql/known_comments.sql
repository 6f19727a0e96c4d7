-- uses: document_entries
SELECT DISTINCT file_name[:-6] AS video_id, record ->> '$.comment_id' AS comment_id
FROM document_entries
WHERE ends_with(file_name, '.json') AND comment_id IS NOT NULL
