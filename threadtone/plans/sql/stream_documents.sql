-- uses: no_comments AS base, document_versions AS versions, upserted_comments
SELECT * EXCLUDE (origin) FROM upserted_comments
