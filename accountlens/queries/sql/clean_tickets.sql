WITH typed AS (
    SELECT * REPLACE (
        CASE
            WHEN regexp_full_match(created_date, '\s*\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?\s*')
            THEN TRY_CAST(trim(created_date, E' \t\r\n') AS TIMESTAMP)
        END AS created_date,
        CASE
            WHEN regexp_full_match(resolved_date, '\s*\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?\s*')
            THEN TRY_CAST(trim(resolved_date, E' \t\r\n') AS TIMESTAMP)
        END AS resolved_date,
        CASE
            WHEN regexp_full_match(satisfaction_score, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(satisfaction_score AS DOUBLE)
        END AS satisfaction_score
    )
    FROM support_tickets_source
)
SELECT *, floor((epoch_us(resolved_date) - epoch_us(created_date)) / 86400e6)::BIGINT AS resolution_days
FROM typed
