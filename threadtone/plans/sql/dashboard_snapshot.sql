-- uses: kpi_by_filter, top_phrases, phrase_words, sentiment_by_category
WITH chosen AS (SELECT * FROM scored_comments WHERE category = 'teardowns')
SELECT
    'kpi' AS panel,
    unnest(['comment_count', 'positive_pct', 'neutral_pct', 'negative_pct', 'avg_score']) AS item,
    '' AS series,
    unnest([coalesce(max(comment_count), 0), max(positive_pct), max(neutral_pct),
            max(negative_pct), max(avg_score)]) AS amount
FROM kpi_by_filter WHERE category_filter = 'teardowns' AND label_filter = 'All'
UNION ALL
SELECT 'words', word, sentiment_label, count(*) / max(count(*)) OVER (PARTITION BY sentiment_label)
FROM phrase_words WHERE category = 'teardowns' GROUP BY sentiment_label, word
QUALIFY row_number() OVER (PARTITION BY sentiment_label ORDER BY count(*) DESC, word) <= 50
UNION ALL
SELECT 'timeline', comment_date::VARCHAR, sentiment_label, count(*)
FROM chosen WHERE comment_date >= DATE '2025-07-01' GROUP BY comment_date, sentiment_label
UNION ALL
SELECT 'phrases', phrase, '', comment_count
FROM top_phrases WHERE category_filter = 'teardowns' AND label_filter = 'All'
UNION ALL
(SELECT 'videos', video_id, '', count(*) FROM chosen GROUP BY video_id ORDER BY 4 DESC, 2 LIMIT 12)
UNION ALL
SELECT 'labels', sentiment_label, '', count(*) FROM chosen GROUP BY sentiment_label
UNION ALL
SELECT 'by_category', category, sentiment_label, comment_count FROM sentiment_by_category
UNION ALL
SELECT 'categories', category, '', sum(comment_count) FROM sentiment_by_category GROUP BY category
