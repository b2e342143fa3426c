-- uses: profile_rows
SELECT source_row, customer_id, value_tier, total_net_revenue::DOUBLE AS total_net_revenue,
    low_satisfaction, slow_resolution, inactive
FROM profile_rows
WHERE risk_flag
