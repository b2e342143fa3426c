-- uses: clean_tickets
WITH marked AS (
    SELECT *, created_date <= lag(created_date) OVER timeline + INTERVAL 72 HOURS AS continues
    FROM clean_tickets
    WHERE customer_id IS NOT NULL AND created_date IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY created_date)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY customer_id ORDER BY created_date) AS episode_no
    FROM marked
)
SELECT
    customer_id,
    episode_no,
    min(created_date) AS first_contact,
    max(created_date) AS last_contact,
    count(*) AS tickets,
    count(*) - count(resolved_date) AS open_tickets,
    min(satisfaction_score) AS lowest_score
FROM numbered
GROUP BY ALL
