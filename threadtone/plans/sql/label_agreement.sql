-- uses: judged_comments
WITH grid AS (
    SELECT verdict, unnest(['positive', 'neutral', 'negative']) AS sentiment_label
    FROM (VALUES ('positive'), ('neutral'), ('negative')) AS named(verdict)
)
SELECT
    verdict, sentiment_label,
    count(comment_id) AS comment_count,
    100 * comment_count / nullif(sum(comment_count) OVER (PARTITION BY verdict), 0) AS verdict_pct,
    (SELECT 100 * avg((verdict = sentiment_label)::INT) FROM judged_comments) AS agreement_pct
FROM grid LEFT JOIN judged_comments USING (verdict, sentiment_label)
GROUP BY verdict, sentiment_label
