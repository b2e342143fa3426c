-- uses: period_orders
WITH grid AS (
    SELECT product_category, unnest(range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS order_month
    FROM (SELECT DISTINCT product_category FROM period_orders WHERE product_category IS NOT NULL)
),
monthly AS (
    SELECT g.*, count(order_id) AS orders, coalesce(sum(net_revenue), 0) AS revenue
    FROM grid g
    LEFT JOIN period_orders o
        ON o.product_category = g.product_category AND date_trunc('month', o.order_date) = g.order_month
    GROUP BY ALL
)
SELECT
    product_category,
    order_month,
    orders,
    revenue::DOUBLE AS net_revenue,
    (lag(revenue, 1) OVER series)::DOUBLE AS previous_month_revenue,
    (lag(revenue, 12) OVER series)::DOUBLE AS previous_year_revenue,
    (sum(revenue) OVER (PARTITION BY product_category, year(order_month) ORDER BY order_month))::DOUBLE
        AS year_to_date_revenue
FROM monthly
WINDOW series AS (PARTITION BY product_category ORDER BY order_month)
