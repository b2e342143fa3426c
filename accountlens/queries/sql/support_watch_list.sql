-- uses: ticket_summary
SELECT
    *,
    coalesce(avg_satisfaction_score < 3, false) AS low_satisfaction,
    coalesce(avg_resolution_days > 7, false) AS slow_resolution
FROM ticket_summary
WHERE low_satisfaction OR slow_resolution
