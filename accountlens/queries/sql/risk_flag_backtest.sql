-- uses: profile_backfill, first_orders
WITH afterwards AS (
    SELECT customer_id, count(order_id) AS orders, sum(net_revenue) AS revenue
    FROM first_orders
    WHERE order_date >= DATE '2025-07-01' AND order_date < DATE '2026-01-01'
    GROUP BY customer_id
)
SELECT
    value_tier,
    support_risk,
    count(*) AS buyers,
    count(*) FILTER (coalesce(orders, 0) = 0) AS lapsed_buyers,
    lapsed_buyers / buyers AS lapse_rate,
    sum(total_net_revenue) AS revenue_before,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue_after
FROM profile_backfill
LEFT JOIN afterwards USING (customer_id)
WHERE as_of = DATE '2025-07-01' AND order_count > 0
GROUP BY value_tier, support_risk
