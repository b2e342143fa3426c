-- uses: priced_orders, first_orders, clean_customers, clean_tickets
SELECT
    'orders' AS dataset,
    unnest([
        'excluded_duplicates', 'trimmed_customer_id', 'invalid_order_date',
        'invalid_quantity', 'defaulted_discount', 'discount_out_of_range'
    ]) AS "check",
    unnest([
        (SELECT count(*) FROM orders_source) - count(*),
        count(*) FILTER (customer_id <> raw.customer_id),
        count(*) - count(order_date),
        count(*) FILTER (quantity IS NULL OR quantity <= 0 OR quantity <> floor(quantity)),
        count(*) - count(stated_discount),
        count(*) FILTER (discount_pct NOT BETWEEN 0 AND 100)
    ]) AS "count"
FROM priced_orders
WHERE source_row IN (SELECT source_row FROM first_orders)
UNION ALL
SELECT
    'customers',
    unnest(['recased_name', 'invalid_signup_date']),
    unnest([count(*) FILTER (c.customer_name <> raw.customer_name), count(*) - count(c.signup_date)])
FROM clean_customers c
JOIN customers_source raw USING (source_row)
UNION ALL
SELECT
    'tickets',
    unnest(['invalid_created_date', 'unreadable_resolved_date', 'negative_resolution', 'score_out_of_range']),
    unnest([
        count(*) - count(created_date),
        (SELECT count(resolved_date) FROM support_tickets_source) - count(resolved_date),
        count(*) FILTER (resolution_days < 0),
        count(*) FILTER (satisfaction_score NOT BETWEEN 1 AND 5)
    ])
FROM clean_tickets
