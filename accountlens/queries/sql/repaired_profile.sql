-- uses: repaired_rows
SELECT * REPLACE (total_net_revenue::DOUBLE AS total_net_revenue) FROM repaired_rows
