-- uses: profile_rows
SELECT * EXCLUDE (low_satisfaction, slow_resolution, inactive) REPLACE (total_net_revenue::DOUBLE AS total_net_revenue)
FROM profile_rows
