-- uses: profile_rows, priced_orders
WITH shown AS (
    SELECT * FROM profile_rows WHERE region IS NOT NULL OR (SELECT count(region) FROM profile_rows) = 0
)
SELECT
    'kpi' AS panel,
    unnest(['customers', 'total_net_revenue', 'average_order_value', 'average_satisfaction_score']) AS label,
    round_even(unnest([
        count(DISTINCT customer_id)::DOUBLE,
        coalesce(sum(total_net_revenue), 0)::DOUBLE,
        avg(average_order_value),
        avg(avg_satisfaction_score)
    ]), 2) AS value
FROM shown
UNION ALL
SELECT 'region', region, sum(total_net_revenue)::DOUBLE FROM shown WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'category', product_category, coalesce(sum(net_revenue), 0)::DOUBLE
FROM priced_orders
WHERE product_category IS NOT NULL AND raw.customer_id IN (SELECT customer_id FROM shown)
GROUP BY product_category
UNION ALL
SELECT 'risk', 'risk_rows', count(*) FILTER (risk_flag) FROM shown
