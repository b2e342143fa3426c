-- uses: ticket_preceding_order
SELECT
    created_date::DATE AS ticket_day,
    count(*) AS tickets,
    count(*) FILTER (order_date >= created_date - INTERVAL 72 HOURS) AS tickets_after_order
FROM ticket_preceding_order
WHERE created_date IS NOT NULL
GROUP BY ticket_day
