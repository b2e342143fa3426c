-- The customers to erase as of 2025, with their rows in each export.
-- uses: profile_rows, priced_orders, clean_tickets
WITH facts AS (
    SELECT customer_id, 'customer' AS kind, source_row, inactive, NULL::TIMESTAMP AS moment FROM profile_rows
    UNION ALL
    SELECT customer_id, 'order', NULL, NULL, order_date FROM priced_orders
    UNION ALL
    SELECT customer_id, 'ticket', NULL, NULL, greatest(created_date, resolved_date) FROM clean_tickets
)
SELECT
    lower(regexp_replace(customer_id, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS customer_key,
    count(*) FILTER (kind = 'customer') AS customer_rows,
    count(*) FILTER (kind = 'order') AS order_rows,
    count(*) FILTER (kind = 'ticket') AS ticket_rows
FROM facts
GROUP BY customer_key
HAVING customer_key <> '' AND arg_max(inactive, source_row) AND count(*) FILTER (moment >= DATE '2025-01-01') = 0
