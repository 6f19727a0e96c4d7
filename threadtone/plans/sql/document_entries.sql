-- uses: readable_documents
SELECT
    file_name,
    generate_subscripts(comments, 1)::INT AS entry_no,
    document ->> '$.video_id' AS video_id,
    document ->> '$.category' AS category,
    unnest(comments) AS record
FROM readable_documents
