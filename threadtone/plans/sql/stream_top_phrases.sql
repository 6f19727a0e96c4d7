-- uses: first_messages, text_phrases
SELECT
    row_number() OVER (ORDER BY count(*) DESC, phrase)::INT AS phrase_rank,
    phrase, count(*) AS comment_count
FROM first_messages JOIN text_phrases USING (raw_text)
WHERE is_shown
GROUP BY phrase
ORDER BY 1
LIMIT 20
