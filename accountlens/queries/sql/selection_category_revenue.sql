-- uses: selected_rows, priced_orders
SELECT s.selection_id, o.product_category, coalesce(sum(o.net_revenue), 0)::DOUBLE AS total_net_revenue
FROM (SELECT DISTINCT selection_id, customer_id FROM selected_rows) s
JOIN priced_orders o ON o.raw.customer_id = s.customer_id
WHERE o.product_category IS NOT NULL
GROUP BY ALL
