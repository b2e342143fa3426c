WITH starts AS (
    SELECT *, [region, segment, account_owner, contract_tier, active_flag] AS tracked
    FROM customers_source
    WHERE customer_id IS NOT NULL
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY source_row)
)
SELECT
    customer_id,
    (row_number() OVER history)::INT AS version_no,
    region, segment, account_owner, contract_tier, active_flag,
    source_row AS valid_from_row,
    lead(source_row) OVER history AS valid_to_row,
    valid_to_row IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY source_row)
