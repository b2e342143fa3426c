WITH standings AS (
    SELECT side, customer_id, value_tier, risk_flag,
        CASE WHEN isfinite(total_net_revenue) THEN total_net_revenue END AS revenue
    FROM (SELECT 'before' AS side, * FROM profile_before UNION ALL SELECT 'after', * FROM profile_after)
    WHERE customer_id IS NOT NULL
    QUALIFY source_row = max(source_row) OVER (PARTITION BY side, customer_id)
),
compared AS (
    SELECT
        customer_id,
        CASE WHEN b.side IS NULL THEN 'added' WHEN a.side IS NULL THEN 'removed' ELSE 'changed' END AS change,
        CASE WHEN change = 'changed' THEN concat_ws(
            ',',
            CASE WHEN b.value_tier IS DISTINCT FROM a.value_tier THEN 'value_tier' END,
            CASE WHEN b.risk_flag IS DISTINCT FROM a.risk_flag THEN 'risk_flag' END,
            CASE
                WHEN (b.revenue IS NULL) <> (a.revenue IS NULL) OR abs(b.revenue - a.revenue) >= 0.005
                THEN 'total_net_revenue'
            END
        ) END AS changed_columns,
        b.value_tier AS tier_before,
        a.value_tier AS tier_after,
        b.risk_flag AS risk_before,
        a.risk_flag AS risk_after,
        b.revenue AS revenue_before,
        a.revenue AS revenue_after
    FROM (FROM standings WHERE side = 'before') b
    FULL JOIN (FROM standings WHERE side = 'after') a USING (customer_id)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
