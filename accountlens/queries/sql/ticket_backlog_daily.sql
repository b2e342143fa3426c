-- uses: clean_tickets
WITH spans AS (
    SELECT assigned_team, created_date::DATE AS opened_on, resolved_date::DATE AS resolved_on
    FROM clean_tickets
    WHERE assigned_team IS NOT NULL AND created_date IS NOT NULL AND (resolved_date < created_date) IS NOT TRUE
),
grid AS (
    SELECT *, unnest(range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS backlog_day FROM spans
)
SELECT
    assigned_team,
    backlog_day,
    count(*) FILTER (opened_on = backlog_day) AS opened,
    count(*) FILTER (resolved_on = backlog_day) AS resolved,
    count(*) FILTER (opened_on <= backlog_day AND (resolved_on IS NULL OR resolved_on > backlog_day)) AS backlog
FROM grid
GROUP BY assigned_team, backlog_day
