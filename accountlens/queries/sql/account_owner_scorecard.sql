-- uses: profile_rows
SELECT
    account_owner,
    count(*) AS customers,
    count(*) FILTER (risk_flag) AS risk_customers,
    count(*) FILTER (risk_flag AND value_tier = 'High') AS high_tier_at_risk,
    sum(p.total_net_revenue)::DOUBLE AS total_net_revenue,
    coalesce(sum(p.total_net_revenue) FILTER (risk_flag), 0)::DOUBLE AS revenue_at_risk,
    rank() OVER (ORDER BY coalesce(sum(p.total_net_revenue) FILTER (risk_flag), 0) DESC) AS risk_rank
FROM profile_rows p
WHERE account_owner IS NOT NULL
    AND source_row IN (SELECT max(source_row) FROM customers_source WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY account_owner
