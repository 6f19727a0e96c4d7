-- uses: fetch_new_comments
WITH together AS (
    SELECT fetch_outcomes.video_id, record, false AS is_new, 0 AS page_no, entry_no AS item_no
    FROM fetch_outcomes JOIN document_entries ON file_name = fetch_outcomes.video_id || '.json'
    WHERE status = 'ok'
    UNION ALL
    SELECT video_id, to_json(fetched), true, page_no, item_no FROM fetch_new_comments AS fetched
)
SELECT
    video_id, category, list_no, record, is_new,
    row_number() OVER (
        PARTITION BY video_id
        ORDER BY record ->> '$.published_at' NULLS FIRST, is_new, page_no, item_no
    )::INT AS entry_no
FROM together JOIN catalog_videos USING (video_id)
