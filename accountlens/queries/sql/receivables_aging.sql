-- uses: first_orders
WITH unpaid AS (
    SELECT customer_id, currency, net_revenue, DATE '2026-01-01' - order_date::DATE AS days_old
    FROM first_orders
    WHERE customer_id IS NOT NULL AND net_revenue > 0
        AND regexp_full_match(lower(payment_status), '[\s\v\x85\p{Z}]*(pending|overdue)[\s\v\x85\p{Z}]*')
)
SELECT
    customer_id,
    currency,
    count(*) AS unpaid_orders,
    coalesce(sum(net_revenue) FILTER (days_old <= 30), 0)::DOUBLE AS up_to_30,
    coalesce(sum(net_revenue) FILTER (days_old BETWEEN 31 AND 90), 0)::DOUBLE AS days_31_to_90,
    coalesce(sum(net_revenue) FILTER (days_old > 90), 0)::DOUBLE AS over_90,
    coalesce(sum(net_revenue) FILTER (days_old IS NULL), 0)::DOUBLE AS undated
FROM unpaid
GROUP BY customer_id, currency
