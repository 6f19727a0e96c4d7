-- uses: comment_words
WITH RECURSIVE uses AS (
    SELECT DISTINCT comment_id, word FROM comment_words
), estimates AS (
    SELECT 0 AS pass, word, count(*) AS comment_count, 0::DOUBLE AS valence
    FROM uses
    WHERE word NOT IN (SELECT token FROM sentiment_lexicon UNION SELECT word FROM stop_words)
    GROUP BY word
    HAVING count(*) >= 5
    UNION ALL
    SELECT pass + 1, word, count(*), avg(comment_value)
    FROM (
        SELECT pass, word,
               avg(coalesce(estimates.valence, seeds.valence)) OVER (PARTITION BY comment_id)
                   AS comment_value
        FROM uses
        LEFT JOIN estimates USING (word)
        LEFT JOIN sentiment_lexicon AS seeds ON token = word
    )
    WHERE pass < 5
    GROUP BY pass, word
)
SELECT word, comment_count, round(valence, 9) AS valence FROM estimates WHERE pass = 5
