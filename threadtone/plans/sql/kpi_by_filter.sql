-- uses: filter_matches
SELECT
    category_filter, label_filter,
    count(comment_id) AS comment_count,
    100 * avg((sentiment_label = 'positive')::INT) AS positive_pct,
    100 * avg((sentiment_label = 'neutral')::INT) AS neutral_pct,
    100 * avg((sentiment_label = 'negative')::INT) AS negative_pct,
    avg(sentiment_score) AS avg_score
FROM filter_matches
GROUP BY ALL
