-- uses: spam_filter
WITH RECURSIVE spam AS (
    SELECT author, lower(cleaned_text) AS form, count(*) AS copies
    FROM stored_comments JOIN clean_text USING (comment_id) JOIN spam_filter USING (comment_id)
    WHERE is_spam AND author IS NOT NULL
    GROUP BY ALL
), reached AS (
    SELECT author, author AS other FROM spam
    UNION
    SELECT reached.author, theirs.author
    FROM reached JOIN spam AS ours ON ours.author = other JOIN spam AS theirs USING (form)
), members AS (
    SELECT author, min(other) AS ring_id FROM reached GROUP BY author
)
SELECT
    author, ring_id,
    count(*) OVER (PARTITION BY ring_id) AS ring_size,
    sum(copies)::BIGINT AS spam_count,
    (sum(sum(copies)) OVER (PARTITION BY ring_id))::BIGINT AS ring_spam_count
FROM members JOIN spam USING (author)
GROUP BY author, ring_id
