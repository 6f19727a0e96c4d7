-- uses: utc_comments AS base, document_versions AS versions, upserted_comments, text_scores
WITH by_cleaned_text AS (
    SELECT DISTINCT cleaned_text, sentiment_label, sentiment_score
    FROM text_scores JOIN cleaned_texts USING (raw_text)
)
SELECT
    comment_id, base.video_id,
    was.sentiment_label AS old_label, was.sentiment_score AS old_score,
    became.sentiment_label AS new_label, became.sentiment_score AS new_score,
    old_label <> new_label AS label_changed
FROM base
JOIN cleaned_texts USING (raw_text)
JOIN text_scores AS was USING (raw_text)
JOIN upserted_comments AS loaded USING (comment_id)
JOIN by_cleaned_text AS became ON became.cleaned_text = loaded.cleaned_text
WHERE loaded.cleaned_text <> cleaned_texts.cleaned_text
