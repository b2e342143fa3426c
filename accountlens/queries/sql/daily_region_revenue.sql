-- uses: first_orders, customer_master
SELECT order_date::DATE AS order_day, region, count(order_id) AS orders,
    coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue
FROM first_orders
JOIN customer_master USING (customer_id)
WHERE order_date IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
