-- uses: report_phrases, sentiment_scores
SELECT
    row_number() OVER (ORDER BY count(*) DESC, phrase)::INT AS phrase_rank,
    phrase,
    count(*) AS comment_count,
    count(DISTINCT video_id) AS video_count,
    count(*) FILTER (sentiment_label = 'positive') AS positive,
    count(*) FILTER (sentiment_label = 'neutral') AS neutral,
    count(*) FILTER (sentiment_label = 'negative') AS negative,
    avg(sentiment_score) AS avg_score
FROM report_phrases JOIN sentiment_scores USING (comment_id)
GROUP BY phrase
QUALIFY row_number() OVER (ORDER BY count(*) DESC, phrase) <= 50
