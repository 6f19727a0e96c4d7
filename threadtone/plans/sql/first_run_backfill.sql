-- uses: no_documents AS readable_documents
-- uses: no_comments AS base, fetched_versions AS versions, upserted_comments, text_analyses
SELECT * EXCLUDE (origin, raw_text, updated_at)
FROM upserted_comments JOIN text_analyses ON raw_text = origin.analysed_text
