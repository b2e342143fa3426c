-- uses: period_orders
WITH gaps AS (
    SELECT *, order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) AS gap
    FROM (SELECT DISTINCT customer_id, order_date::DATE AS order_day FROM period_orders WHERE customer_id IS NOT NULL)
)
SELECT
    customer_id,
    count(*)::INT AS order_days,
    max(order_day) AS last_order_day,
    median(gap)::DOUBLE AS median_gap_days,
    (DATE '2026-01-01' - max(order_day))::INT AS silent_days
FROM gaps
GROUP BY customer_id
HAVING order_days >= 4 AND silent_days > 3 * median_gap_days
