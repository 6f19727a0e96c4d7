-- uses: first_messages, text_scores
SELECT
    if(grouping(category) = 1, 'All', category) AS category_filter,
    count(*) AS comment_count,
    sum(latest_likes)::BIGINT AS total_likes,
    100 * avg((sentiment_label = 'positive')::INT) AS positive_pct,
    100 * avg((sentiment_label = 'neutral')::INT) AS neutral_pct,
    100 * avg((sentiment_label = 'negative')::INT) AS negative_pct,
    avg(sentiment_score) AS avg_score
FROM first_messages JOIN text_scores USING (raw_text)
GROUP BY ROLLUP (category)
HAVING count(*) > 0 AND (grouping(category) = 1 OR category <> 'All')
