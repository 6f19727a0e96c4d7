-- uses: usable_reviews
WITH opinions AS (
    SELECT comment_id, reviewer_id, first(verdict ORDER BY reviewed_at DESC NULLS LAST, verdict) AS said
    FROM usable_reviews
    WHERE comment_id IS NOT NULL AND reviewer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.said AS verdict,
    count(DISTINCT (own.comment_id, own.reviewer_id)) AS verdict_count,
    count(other.said) AS second_opinions,
    count(*) FILTER (other.said = own.said) AS agreeing,
    100 * avg((other.said = own.said)::INT) AS agreement_pct
FROM opinions AS own
LEFT JOIN opinions AS other
    ON other.comment_id = own.comment_id AND other.reviewer_id <> own.reviewer_id
GROUP BY own.said
