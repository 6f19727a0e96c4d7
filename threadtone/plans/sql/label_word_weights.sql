-- uses: phrase_words
SELECT
    sentiment_label,
    row_number() OVER (PARTITION BY sentiment_label ORDER BY count(*) DESC, word)::INT AS word_rank,
    word,
    count(*) AS occurrences,
    count(*) / max(count(*)) OVER (PARTITION BY sentiment_label) AS weight
FROM phrase_words
GROUP BY sentiment_label, word
QUALIFY word_rank <= 50
