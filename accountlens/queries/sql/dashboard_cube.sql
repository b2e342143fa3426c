-- uses: profile_rows
SELECT
    grouping(region, segment, industry, value_tier)::INT AS rolled_up,
    region, segment, industry, value_tier,
    count(DISTINCT customer_id) AS customers,
    sum(total_net_revenue)::DOUBLE AS total_net_revenue,
    avg(average_order_value) AS average_order_value,
    avg(avg_satisfaction_score) AS average_satisfaction_score,
    count(*) FILTER (risk_flag) AS risk_rows
FROM profile_rows
GROUP BY CUBE (region, segment, industry, value_tier)
HAVING count(*) > 0
