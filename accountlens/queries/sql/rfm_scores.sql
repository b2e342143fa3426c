-- uses: period_orders
WITH buyers AS (
    SELECT
        customer_id,
        (DATE '2026-01-01' - max(order_date)::DATE)::INT AS recency_days,
        count(*) AS frequency,
        coalesce(sum(net_revenue), 0) AS revenue
    FROM period_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    customer_id,
    recency_days,
    frequency,
    revenue::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
