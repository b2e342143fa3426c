-- The first row of each order id, with exact money.
-- uses: priced_orders
SELECT * EXCLUDE (raw, stated_discount)
FROM priced_orders
WHERE source_row IN (SELECT min(source_row) FROM orders_source GROUP BY order_id)
