-- uses: text_scores, text_phrases
SELECT raw_text, sentiment_label, sentiment_score, coalesce(phrases, []) AS phrases
FROM text_scores
LEFT JOIN (
    SELECT raw_text, list(phrase ORDER BY phrase_rank) AS phrases FROM text_phrases GROUP BY ALL
) USING (raw_text)
