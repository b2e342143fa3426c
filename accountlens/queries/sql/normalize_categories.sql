-- uses: spelling_counts
SELECT
    column_name,
    raw_value,
    first_value(raw_value) OVER (same_label ORDER BY row_count DESC, raw_value) AS canonical_value,
    row_count,
    (sum(row_count) OVER same_label)::BIGINT AS group_rows
FROM spelling_counts
WHERE raw_value IS NOT NULL AND column_name IN ('product_category', 'payment_status', 'currency', 'region', 'segment')
WINDOW same_label AS (PARTITION BY column_name, lower(trim(regexp_replace(raw_value, '[\s\v\x85\p{Z}]+', ' ', 'g'))))
