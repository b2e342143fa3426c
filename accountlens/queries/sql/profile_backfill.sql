-- uses: crm_ids, first_orders, clean_tickets
WITH grid AS (
    SELECT customer_id, unnest(generate_series(DATE '2024-04-01', DATE '2026-01-01', INTERVAL 3 MONTHS))::DATE AS as_of
    FROM crm_ids
),
ordered AS (
    SELECT g.*, count(order_id) AS order_count, coalesce(sum(net_revenue), 0) AS revenue
    FROM grid g
    LEFT JOIN first_orders o ON o.customer_id = g.customer_id AND o.order_date < g.as_of
    GROUP BY ALL
),
served AS (
    SELECT g.*, avg(resolution_days) AS avg_resolution_days, avg(satisfaction_score) AS avg_satisfaction_score
    FROM grid g
    LEFT JOIN clean_tickets t ON t.customer_id = g.customer_id AND t.resolved_date < g.as_of
    GROUP BY ALL
)
SELECT
    customer_id,
    as_of,
    order_count,
    revenue::DOUBLE AS total_net_revenue,
    CASE WHEN revenue >= 10000 THEN 'High' WHEN revenue >= 1000 THEN 'Medium' ELSE 'Low' END AS value_tier,
    avg_resolution_days,
    avg_satisfaction_score,
    coalesce(avg_satisfaction_score < 3 OR avg_resolution_days > 7, false) AS support_risk
FROM ordered
JOIN served USING (customer_id, as_of)
