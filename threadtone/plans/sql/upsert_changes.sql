-- uses: utc_comments AS base, document_versions AS versions, upserted_comments
WITH effects AS (
    SELECT
        loaded.video_id,
        CASE WHEN origin.is_new THEN 'inserted'
             WHEN origin.last_turn IS NULL THEN 'untouched'
             WHEN loaded.cleaned_text <> cleaned_texts.cleaned_text THEN 'edited'
             WHEN loaded.like_count IS DISTINCT FROM base.like_count
                 OR loaded.reply_count IS DISTINCT FROM base.reply_count
                 OR loaded.updated_at IS DISTINCT FROM base.updated_at THEN 'refreshed'
             ELSE 'unchanged' END AS effect
    FROM upserted_comments AS loaded
    LEFT JOIN base USING (comment_id)
    LEFT JOIN cleaned_texts USING (raw_text)
)
SELECT
    video_id,
    count(*) FILTER (effect = 'inserted') AS inserted,
    count(*) FILTER (effect = 'untouched') AS untouched,
    count(*) FILTER (effect = 'edited') AS edited,
    count(*) FILTER (effect = 'refreshed') AS refreshed,
    count(*) FILTER (effect = 'unchanged') AS unchanged
FROM effects
GROUP BY video_id
