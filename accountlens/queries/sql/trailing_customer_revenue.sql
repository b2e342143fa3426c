-- uses: first_orders
WITH dated AS (
    SELECT customer_id, order_date::DATE AS order_day, coalesce(net_revenue, 0) AS revenue
    FROM first_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT DISTINCT
    customer_id,
    order_day,
    (sum(revenue) OVER (PARTITION BY customer_id, order_day))::DOUBLE AS day_revenue,
    count(*) OVER past_year AS trailing_orders,
    (sum(revenue) OVER past_year)::DOUBLE AS trailing_revenue,
    CASE
        WHEN sum(revenue) OVER past_year >= 10000 THEN 'High'
        WHEN sum(revenue) OVER past_year >= 1000 THEN 'Medium'
        ELSE 'Low'
    END AS trailing_tier
FROM dated
WINDOW past_year AS (PARTITION BY customer_id ORDER BY order_day RANGE INTERVAL 364 DAYS PRECEDING)
