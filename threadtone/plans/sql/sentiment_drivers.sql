-- uses: comment_words
WITH totals AS (
    SELECT
        category, word, if(valence > 0, 'positive', 'negative') AS polarity,
        count(*) AS occurrences, count(DISTINCT comment_id) AS comment_count,
        round(count(*) * valence, 6) AS total_valence
    FROM comment_words JOIN sentiment_lexicon ON token = word
    WHERE category IS NOT NULL AND valence <> 0
    GROUP BY category, word, valence
)
SELECT
    category, polarity,
    row_number() OVER (PARTITION BY category, polarity ORDER BY abs(total_valence) DESC, word)::INT
        AS word_rank,
    word, occurrences, comment_count, total_valence
FROM totals
QUALIFY word_rank <= 10
