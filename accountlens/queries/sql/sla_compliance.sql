-- uses: sla_outcomes
SELECT
    assigned_team,
    severity,
    count(*) AS tickets,
    count(*) - count(resolved_date) AS open_tickets,
    count(*) FILTER (breached) AS breached_tickets,
    breached_tickets / tickets AS breach_rate
FROM sla_outcomes
GROUP BY assigned_team, severity
