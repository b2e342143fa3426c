-- uses: clean_tickets, first_orders
WITH contacts AS (
    SELECT customer_id, created_date::DATE AS contact_day, count(*) AS bad_tickets
    FROM clean_tickets
    WHERE customer_id IS NOT NULL AND created_date IS NOT NULL AND satisfaction_score < 3
    GROUP BY ALL
),
paired AS (
    SELECT c.*, order_date::DATE - contact_day AS days_later, net_revenue
    FROM contacts c
    LEFT JOIN first_orders USING (customer_id)
)
SELECT
    customer_id,
    contact_day,
    bad_tickets,
    count(*) FILTER (days_later BETWEEN -90 AND -1) AS orders_before,
    count(*) FILTER (days_later BETWEEN 1 AND 90) AS orders_after,
    coalesce(sum(net_revenue) FILTER (days_later BETWEEN -90 AND -1), 0)::DOUBLE AS revenue_before,
    coalesce(sum(net_revenue) FILTER (days_later BETWEEN 1 AND 90), 0)::DOUBLE AS revenue_after
FROM paired
GROUP BY customer_id, contact_day, bad_tickets
