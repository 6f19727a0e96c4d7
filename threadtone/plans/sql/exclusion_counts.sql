-- uses: screened_comments
SELECT rule, count(*) FILTER (applies) AS removed_count, 100 * avg(applies::INT) AS removed_pct
FROM (
    SELECT
        unnest(['spam', 'language', 'period', 'any']) AS rule,
        unnest([is_spam, excluded, off_period, is_spam OR excluded OR off_period]) AS applies
    FROM screened_comments
)
GROUP BY rule
