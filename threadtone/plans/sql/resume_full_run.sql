-- uses: utc_comments AS base, fetched_versions AS versions, upserted_comments, text_analyses
SELECT * EXCLUDE (origin, raw_text)
FROM upserted_comments JOIN text_analyses ON raw_text = origin.analysed_text
