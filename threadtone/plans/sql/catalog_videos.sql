WITH listings AS (
    SELECT block_no, category, unnest(videos).video_id AS video_id,
           generate_subscripts(videos, 1) AS place
    FROM video_catalog
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS times
    FROM listings
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY block_no, place) = 1
)
SELECT video_id, category, row_number() OVER (ORDER BY block_no, place) AS list_no, times AS listings
FROM firsts
