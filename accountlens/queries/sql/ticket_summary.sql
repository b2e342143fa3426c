-- uses: clean_tickets
SELECT
    customer_id,
    count(ticket_id) AS ticket_count,
    avg(resolution_days) AS avg_resolution_days,
    avg(satisfaction_score) AS avg_satisfaction_score
FROM clean_tickets
WHERE customer_id IS NOT NULL
GROUP BY customer_id
