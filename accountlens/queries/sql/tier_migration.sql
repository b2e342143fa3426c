-- uses: crm_ids, period_orders
WITH yearly AS (
    SELECT
        customer_id,
        year(order_date) AS order_year,
        coalesce(sum(net_revenue), 0) AS revenue,
        CASE WHEN revenue >= 10000 THEN 'High' WHEN revenue >= 1000 THEN 'Medium' ELSE 'Low' END AS tier
    FROM period_orders
    GROUP BY customer_id, order_year
)
SELECT
    coalesce(a.tier, 'Idle') AS tier_2024,
    coalesce(b.tier, 'Idle') AS tier_2025,
    count(*) AS customers,
    coalesce(sum(a.revenue), 0)::DOUBLE AS revenue_2024,
    coalesce(sum(b.revenue), 0)::DOUBLE AS revenue_2025
FROM crm_ids c
LEFT JOIN yearly a ON a.customer_id = c.customer_id AND a.order_year = 2024
LEFT JOIN yearly b ON b.customer_id = c.customer_id AND b.order_year = 2025
GROUP BY ALL
