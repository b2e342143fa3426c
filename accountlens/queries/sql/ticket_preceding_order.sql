-- uses: clean_tickets, first_orders
WITH last_at_each_time AS (
    SELECT * FROM first_orders
    WHERE order_date IS NOT NULL
    QUALIFY source_row = max(source_row) OVER (PARTITION BY customer_id, order_date)
)
SELECT t.ticket_id, t.customer_id, t.created_date,
    o.source_row AS order_source_row, o.order_id, o.order_date, o.product_category
FROM clean_tickets t
ASOF LEFT JOIN last_at_each_time o ON o.customer_id = t.customer_id AND o.order_date <= t.created_date
