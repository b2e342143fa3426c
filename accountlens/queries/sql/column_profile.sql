-- uses: spelling_counts
WITH text_columns AS (
    SELECT regexp_extract(table_name, '([a-z]+)_source', 1) AS dataset, column_name
    FROM information_schema.columns
    WHERE table_name IN ('orders_source', 'customers_source', 'support_tickets_source') AND data_type = 'VARCHAR'
)
SELECT
    dataset,
    column_name,
    coalesce(sum(s.row_count), 0)::BIGINT AS row_count,
    coalesce(sum(s.row_count) FILTER (raw_value IS NULL), 0)::BIGINT AS null_count,
    count(raw_value) AS distinct_count,
    coalesce(sum(s.row_count) FILTER (regexp_matches(raw_value, '^[\s\v\x85\p{Z}]|[\s\v\x85\p{Z}]$')), 0)::BIGINT
        AS padded_count,
    max(length(raw_value))::INT AS max_length,
    any_value(raw_value ORDER BY s.row_count DESC, raw_value) AS top_value,
    coalesce(max(s.row_count) FILTER (raw_value IS NOT NULL), 0) AS top_count
FROM text_columns
LEFT JOIN spelling_counts s USING (dataset, column_name)
GROUP BY dataset, column_name
