-- uses: filter_matches, report_phrases
WITH counts AS (
    SELECT category_filter, label_filter, phrase, count(*) AS comment_count
    FROM filter_matches JOIN report_phrases USING (comment_id)
    GROUP BY ALL
)
SELECT
    category_filter, label_filter,
    row_number() OVER (
        PARTITION BY category_filter, label_filter ORDER BY comment_count DESC, phrase
    )::INT AS phrase_rank,
    phrase, comment_count
FROM counts
QUALIFY phrase_rank <= 20
