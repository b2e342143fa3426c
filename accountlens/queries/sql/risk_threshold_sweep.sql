-- uses: profile_rows
WITH outcomes AS (
    SELECT *, inactive OR coalesce(avg_satisfaction_score < score_below OR avg_resolution_days > days_above, false)
        AS at_risk
    FROM unnest([2.0, 2.5, 3.0, 3.5, 4.0]) scores (score_below)
    JOIN unnest([3, 5, 7, 10, 14]) days (days_above) ON true
    LEFT JOIN profile_rows ON true
)
SELECT
    score_below,
    days_above,
    count(*) FILTER (at_risk) AS risk_rows,
    coalesce(sum(total_net_revenue) FILTER (at_risk), 0)::DOUBLE AS revenue_at_risk,
    count(*) FILTER (at_risk <> risk_flag) AS changed_rows
FROM outcomes
GROUP BY ALL
