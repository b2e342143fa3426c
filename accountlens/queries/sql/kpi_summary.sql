-- uses: profile_rows
SELECT
    unnest(['customers', 'total_net_revenue', 'average_order_value', 'average_satisfaction_score']) AS metric,
    unnest([
        count(DISTINCT customer_id)::DOUBLE,
        coalesce(sum(total_net_revenue), 0)::DOUBLE,
        avg(average_order_value),
        avg(avg_satisfaction_score)
    ]) AS value
FROM profile_rows
