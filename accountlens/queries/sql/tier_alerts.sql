-- uses: first_orders
WITH running AS (
    SELECT *, sum(net_revenue) OVER (PARTITION BY customer_id ORDER BY source_row) AS revenue
    FROM first_orders
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, value_tier, source_row, order_id, revenue::DOUBLE AS running_revenue
FROM running
JOIN (VALUES ('Medium', 1000), ('High', 10000)) tiers (value_tier, threshold) ON revenue >= threshold
QUALIFY source_row = min(source_row) OVER (PARTITION BY customer_id, value_tier)
