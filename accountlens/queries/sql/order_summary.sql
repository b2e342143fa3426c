-- uses: buyer_totals
SELECT * REPLACE (total_net_revenue::DOUBLE AS total_net_revenue) FROM buyer_totals
