-- uses: priced_orders, clean_tickets
SELECT
    'orders' AS dataset,
    unnest(['total_rows', 'duplicate_order_id', 'missing_customer_id', 'invalid_order_amounts']) AS "check",
    unnest([
        count(*),
        count(*) - count(DISTINCT [order_id]),
        count(*) - count(customer_id),
        count(*) FILTER (order_amount IS NULL OR order_amount < 0)
    ]) AS "count"
FROM priced_orders
UNION ALL
SELECT
    'customers',
    unnest(['total_rows', 'duplicate_customer_id', 'missing_customer_id']),
    unnest([count(*), count(*) - count(DISTINCT [customer_id]), count(*) - count(customer_id)])
FROM customers_source
UNION ALL
SELECT 'tickets', unnest(['total_rows', 'missing_resolved_date']), unnest([count(*), count(*) - count(resolved_date)])
FROM support_tickets_source
UNION ALL
SELECT 'tickets', 'invalid_satisfaction_score', count(*) - count(satisfaction_score) FROM clean_tickets
