-- uses: comment_words
SELECT
    comment_id,
    count(valence) AS hits,
    round(coalesce(sum(valence), 0), 9) + 0 AS valence_sum,
    round(valence_sum / sqrt(valence_sum * valence_sum + 15), 4) AS sentiment_score,
    CASE WHEN sentiment_score >= 0.05 THEN 'positive'
         WHEN sentiment_score <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM stored_comments
LEFT JOIN comment_words USING (comment_id)
LEFT JOIN sentiment_lexicon ON token = word
GROUP BY comment_id
