-- uses: clean_tickets
WITH aged AS (
    SELECT
        severity,
        resolved_date,
        floor((epoch_us(coalesce(resolved_date, TIMESTAMP '2026-01-01')) - epoch_us(created_date)) / 86400e6)::BIGINT
            AS age_days
    FROM clean_tickets
    WHERE age_days >= 0
),
steps AS (
    SELECT
        ages.*,
        count(*) AS tickets,
        count(*) FILTER (t.age_days = ages.age_days AND t.resolved_date IS NOT NULL) AS resolved,
        count(*) FILTER (t.age_days = ages.age_days AND t.resolved_date IS NULL) AS still_open
    FROM (SELECT DISTINCT severity, age_days FROM aged) ages
    JOIN aged t ON t.severity IS NOT DISTINCT FROM ages.severity AND t.age_days >= ages.age_days
    GROUP BY ALL
)
SELECT *, product(1 - resolved / tickets) OVER (PARTITION BY severity ORDER BY age_days) AS unresolved_share
FROM steps
