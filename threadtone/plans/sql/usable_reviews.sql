SELECT
    *,
    lower(regexp_replace(
        manual_label, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g'
    )) AS verdict
FROM manual_reviews
WHERE verdict IN ('positive', 'neutral', 'negative')
