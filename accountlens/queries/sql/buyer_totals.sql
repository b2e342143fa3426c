-- uses: first_orders
SELECT
    customer_id,
    count(order_id) AS order_count,
    coalesce(sum(net_revenue), 0) AS total_net_revenue,
    avg(net_revenue) AS average_order_value,
    max(order_date) AS last_order_date
FROM first_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
