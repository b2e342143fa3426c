-- uses: period_orders
WITH active AS (
    SELECT customer_id, date_trunc('quarter', order_date)::DATE AS quarter_start, coalesce(sum(net_revenue), 0) AS now
    FROM period_orders
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
shifted AS (SELECT customer_id, (quarter_start + INTERVAL 3 MONTHS)::DATE AS quarter_start, now AS was FROM active),
firsts AS (SELECT customer_id, min(quarter_start) AS first_quarter FROM active GROUP BY ALL)
SELECT
    quarter_start,
    CASE
        WHEN now IS NULL THEN 'lost'
        WHEN quarter_start = first_quarter THEN 'new'
        WHEN was IS NULL THEN 'returning'
        WHEN now > was THEN 'grown'
        WHEN now < was THEN 'shrunk'
        ELSE 'flat'
    END AS movement,
    count(*) AS customers,
    coalesce(sum(was), 0)::DOUBLE AS previous_revenue,
    coalesce(sum(now), 0)::DOUBLE AS current_revenue
FROM active
FULL JOIN shifted USING (customer_id, quarter_start)
JOIN firsts USING (customer_id)
WHERE quarter_start BETWEEN DATE '2024-04-01' AND DATE '2025-10-01'
GROUP BY ALL
