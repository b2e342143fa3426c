-- The profile with exact money and the reasons for each risk flag.
-- uses: clean_customers, buyer_totals, ticket_summary
SELECT
    c.*,
    coalesce(o.order_count, 0) AS order_count,
    coalesce(o.total_net_revenue, 0) AS total_net_revenue,
    coalesce(o.average_order_value, 0) AS average_order_value,
    o.last_order_date,
    coalesce(t.ticket_count, 0) AS ticket_count,
    t.avg_resolution_days,
    t.avg_satisfaction_score,
    CASE WHEN o.total_net_revenue >= 10000 THEN 'High' WHEN o.total_net_revenue >= 1000 THEN 'Medium' ELSE 'Low' END
        AS value_tier,
    coalesce(t.avg_satisfaction_score < 3, false) AS low_satisfaction,
    coalesce(t.avg_resolution_days > 7, false) AS slow_resolution,
    coalesce(regexp_full_match(lower(c.active_flag), '[\s\v\x85\p{Z}]*(false|0|n|no)[\s\v\x85\p{Z}]*'), false)
        AS inactive,
    low_satisfaction OR slow_resolution OR inactive AS risk_flag
FROM clean_customers c
LEFT JOIN buyer_totals o ON o.customer_id = c.customer_id
LEFT JOIN ticket_summary t ON t.customer_id = c.customer_id
