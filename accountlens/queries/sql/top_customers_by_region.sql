-- uses: buyer_totals
WITH candidates AS (
    SELECT DISTINCT region, customer_id, coalesce(total_net_revenue, 0) AS revenue
    FROM customers_source
    LEFT JOIN buyer_totals USING (customer_id)
    WHERE region IS NOT NULL AND customer_id IS NOT NULL
)
SELECT
    region,
    (row_number() OVER (PARTITION BY region ORDER BY revenue DESC, customer_id))::INT AS position,
    customer_id,
    revenue::DOUBLE AS total_net_revenue,
    CASE WHEN sum(revenue) OVER whole > 0 THEN revenue / sum(revenue) OVER whole END::DOUBLE AS region_share
FROM candidates
WINDOW whole AS (PARTITION BY region)
QUALIFY position <= 10
