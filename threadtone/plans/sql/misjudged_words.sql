-- uses: judged_comments, comment_words
WITH counts AS (
    SELECT
        word,
        count(*) AS comment_count,
        count(*) FILTER (verdict <> sentiment_label) AS misjudged,
        count(*) FILTER (verdict <> sentiment_label AND verdict = 'positive') AS missed_positive,
        count(*) FILTER (verdict <> sentiment_label AND verdict = 'neutral') AS missed_neutral,
        count(*) FILTER (verdict <> sentiment_label AND verdict = 'negative') AS missed_negative,
        (SELECT avg((verdict <> sentiment_label)::INT) FROM judged_comments) AS p
    FROM judged_comments JOIN (SELECT DISTINCT comment_id, word FROM comment_words) USING (comment_id)
    WHERE word NOT IN (SELECT word FROM stop_words)
    GROUP BY word
), tested AS (
    SELECT * EXCLUDE (p),
           round((misjudged - comment_count * p) / sqrt(comment_count * p * (1 - p)), 6) AS z_value
    FROM counts
    WHERE comment_count >= 5 AND p > 0 AND p < 1 AND z_value > 0
)
SELECT row_number() OVER (ORDER BY z_value DESC, word)::INT AS word_rank, *
FROM tested
QUALIFY word_rank <= 20
