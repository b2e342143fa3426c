-- uses: first_orders
SELECT product_category, coalesce(sum(net_revenue), 0)::DOUBLE AS total_net_revenue, count(order_id) AS orders
FROM first_orders
WHERE product_category IS NOT NULL
GROUP BY product_category
