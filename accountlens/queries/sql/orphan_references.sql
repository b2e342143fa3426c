-- uses: first_orders, clean_tickets, crm_ids
WITH used AS (
    SELECT 'orders' AS dataset, customer_id, count(*) AS row_count, coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue
    FROM first_orders
    GROUP BY customer_id
    UNION ALL
    SELECT 'tickets', customer_id, count(*), NULL FROM clean_tickets GROUP BY customer_id
)
SELECT u.*, min(c.customer_id) AS suggested_id
FROM used u
LEFT JOIN crm_ids c
    ON lower(regexp_replace(c.customer_id, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'))
    = lower(regexp_replace(u.customer_id, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'))
WHERE u.customer_id IS NOT NULL AND u.customer_id NOT IN (FROM crm_ids)
GROUP BY ALL
