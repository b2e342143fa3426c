-- uses: clean_customers, first_orders
WITH members AS (
    SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
    FROM clean_customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING year(cohort_month) IN (2024, 2025)
),
grid AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2026-01-01')))::INT AS months_since FROM members
)
SELECT
    cohort_month,
    months_since,
    count(DISTINCT g.customer_id) AS cohort_size,
    count(DISTINCT o.customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(o.net_revenue), 0)::DOUBLE AS net_revenue
FROM grid g
LEFT JOIN first_orders o
    ON o.customer_id = g.customer_id AND date_trunc('month', o.order_date) = cohort_month + to_months(months_since)
GROUP BY cohort_month, months_since
