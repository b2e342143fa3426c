-- uses: profile_rows, repaired_rows
WITH plain AS (
    FROM profile_rows WHERE customer_id IS NOT NULL QUALIFY source_row = max(source_row) OVER (PARTITION BY customer_id)
),
repaired AS (FROM repaired_rows WHERE customer_id IS NOT NULL)
SELECT
    customer_id,
    CASE WHEN plain.source_row IS NULL THEN 'added' WHEN repaired.source_row IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    plain.value_tier AS tier_before,
    repaired.value_tier AS tier_after,
    plain.risk_flag AS risk_before,
    repaired.risk_flag AS risk_after,
    (coalesce(repaired.total_net_revenue, 0) - coalesce(plain.total_net_revenue, 0))::DOUBLE AS revenue_change
FROM plain
FULL JOIN repaired USING (customer_id)
WHERE risk_before IS DISTINCT FROM risk_after OR revenue_change <> 0
