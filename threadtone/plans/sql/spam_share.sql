-- uses: spam_filter
SELECT
    category,
    count(*) AS comment_count,
    count(*) FILTER (has_link) AS link_count,
    count(*) FILTER (is_repeat) AS repeat_count,
    count(*) FILTER (is_spam) AS spam_count,
    100 * avg(is_spam::INT) AS spam_pct
FROM stored_comments JOIN spam_filter USING (comment_id)
GROUP BY category
