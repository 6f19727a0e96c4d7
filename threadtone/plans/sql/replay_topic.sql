-- uses: no_comments AS base, message_versions AS versions, upserted_comments
SELECT * EXCLUDE (origin), origin.last_turn AS last_offset FROM upserted_comments
