-- The stored comments with their times as plain UTC timestamps.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(published_at)) AS published_at,
        make_timestamp(epoch_us(updated_at)) AS updated_at,
        make_timestamp(epoch_us(processed_at)) AS processed_at,
        make_timestamp(epoch_us(ingested_at)) AS ingested_at
    ),
    make_timestamp(epoch_us(published_at))::DATE AS comment_date,
    coalesce(text, '') AS raw_text
FROM stored_comments
