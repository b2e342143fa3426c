-- uses: selected_rows
SELECT
    selection_id,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(total_net_revenue), 0)::DOUBLE AS total_net_revenue,
    avg(average_order_value) AS average_order_value,
    avg(avg_satisfaction_score) AS average_satisfaction_score,
    count(*) FILTER (risk_flag) AS risk_rows
FROM dashboard_selections
LEFT JOIN selected_rows USING (selection_id)
GROUP BY selection_id
