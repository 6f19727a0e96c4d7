-- uses: filter_matches, report_phrases, video_titles
WITH fitting AS (
    SELECT * FROM filter_matches WHERE comment_id IS NOT NULL
), words AS (
    SELECT category_filter, label_filter, sentiment_label, unnest(string_split(phrase, ' ')) AS word
    FROM fitting JOIN report_phrases USING (comment_id)
), videos AS (
    SELECT
        category_filter, label_filter, video_id, coalesce(min(title), video_id) AS title,
        min(category) AS category, count(*) AS comment_count, avg(sentiment_score) AS avg_score
    FROM fitting LEFT JOIN video_titles USING (video_id)
    GROUP BY category_filter, label_filter, video_id
)
SELECT
    category_filter, label_filter, 'timeline' AS panel, comment_date::VARCHAR AS item,
    sentiment_label AS series, count(*)::DOUBLE AS amount
FROM fitting WHERE comment_date >= DATE '2025-07-01' GROUP BY ALL
UNION ALL BY NAME
SELECT
    category_filter, label_filter, 'words' AS panel, word AS item, sentiment_label AS series,
    count(*) / first_value(count(*)) OVER cloud AS amount, row_number() OVER cloud AS item_rank
FROM words GROUP BY category_filter, label_filter, sentiment_label, word
WINDOW cloud AS (
    PARTITION BY category_filter, label_filter, sentiment_label ORDER BY count(*) DESC, word)
QUALIFY item_rank <= 50
UNION ALL BY NAME
SELECT
    category_filter, label_filter, 'videos' AS panel, video_id AS item, '' AS series,
    comment_count AS amount,
    row_number() OVER (choice ORDER BY comment_count DESC, video_id) AS item_rank, title,
    if(length(title) <= 60, title, regexp_replace(title[:60], ' [^ ]*$', '') || '...') AS short_title,
    category, avg_score, count(*) OVER choice AS total_videos
FROM videos
WINDOW choice AS (PARTITION BY category_filter, label_filter)
QUALIFY item_rank <= 12
