-- uses: scored_comments, usable_reviews
SELECT scored_comments.*, verdict
FROM scored_comments JOIN usable_reviews USING (comment_id)
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY reviewed_at DESC NULLS LAST, verdict) = 1
