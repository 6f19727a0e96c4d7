-- uses: version_texts AS texts, cleaned_texts
-- The table `base` after the `versions` have been applied in the order of their turn.
WITH history AS (
    SELECT * FROM base UNION ALL BY NAME SELECT *, text AS raw_text FROM versions
), earliest AS (
    SELECT * FROM history
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY turn NULLS FIRST) = 1
), latest AS (
    SELECT * FROM history JOIN cleaned_texts USING (raw_text)
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY turn DESC NULLS LAST) = 1
)
SELECT
    comment_id, earliest.video_id, earliest.category, earliest.author, earliest.text,
    latest.cleaned_text, latest.like_count, latest.reply_count, earliest.published_at,
    latest.updated_at,
    {
        'is_new': earliest.turn IS NOT NULL,
        'last_turn': latest.turn,
        'analysed_text': if(earliest.turn IS NULL, earliest.raw_text, latest.raw_text)
    } AS origin
FROM earliest JOIN latest USING (comment_id)
