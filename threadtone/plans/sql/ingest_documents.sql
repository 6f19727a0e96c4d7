-- uses: utc_comments AS base, document_versions AS versions, upserted_comments
SELECT
    upserted_comments.* EXCLUDE (origin),
    if(origin.is_new, TIMESTAMP '2025-12-01', processed_at) AS processed_at,
    if(origin.last_turn IS NULL, ingested_at, TIMESTAMP '2025-12-01') AS ingested_at
FROM upserted_comments LEFT JOIN base USING (comment_id)
