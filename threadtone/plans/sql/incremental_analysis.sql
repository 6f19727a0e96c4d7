-- uses: utc_comments AS base, document_versions AS versions, upserted_comments, text_analyses
SELECT
    comment_id, video_id, cleaned_text, sentiment_label, sentiment_score, phrases,
    origin.is_new AS analysed_now
FROM upserted_comments JOIN text_analyses ON raw_text = origin.analysed_text
