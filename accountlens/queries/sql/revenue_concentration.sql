-- uses: buyer_totals, crm_ids
WITH ranked AS (
    SELECT
        customer_id,
        row_number() OVER by_revenue AS position,
        total_net_revenue AS revenue,
        sum(total_net_revenue) OVER by_revenue - total_net_revenue AS earlier,
        sum(total_net_revenue) OVER () AS whole
    FROM buyer_totals
    JOIN crm_ids USING (customer_id)
    WHERE total_net_revenue > 0
    WINDOW by_revenue AS (ORDER BY total_net_revenue DESC, customer_id)
)
SELECT
    customer_id,
    position,
    revenue::DOUBLE AS total_net_revenue,
    (earlier + revenue)::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN earlier * 100 < whole * 80 THEN 'A' WHEN earlier * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
