-- The tickets that can be held against an agreed resolution time.
-- uses: clean_tickets
SELECT
    *,
    epoch_us(coalesce(resolved_date, TIMESTAMP '2026-01-01')) - epoch_us(created_date)
        > TRY_CAST(sla_hours AS DOUBLE) * 3600e6 AS breached
FROM clean_tickets
WHERE created_date IS NOT NULL
    AND (resolved_date IS NULL OR resolved_date >= created_date)
    AND regexp_full_match(sla_hours, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    AND TRY_CAST(sla_hours AS DOUBLE) > 0
