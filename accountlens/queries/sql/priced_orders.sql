-- Every order row, repeats included, typed and with its exact net revenue. The raw row is kept as "raw".
WITH typed AS (
    SELECT
        o.* REPLACE (
            regexp_replace(customer_id, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS customer_id,
            CASE
                WHEN regexp_full_match(order_date, '\s*\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?\s*')
                THEN TRY_CAST(trim(order_date, E' \t\r\n') AS TIMESTAMP)
            END AS order_date,
            CASE
                WHEN regexp_full_match(order_amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN TRY_CAST(order_amount AS DECIMAL(20, 4))
            END AS order_amount,
            CASE
                WHEN regexp_full_match(quantity, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN TRY_CAST(quantity AS DOUBLE)
            END AS quantity,
            CASE
                WHEN regexp_full_match(discount_pct, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN TRY_CAST(discount_pct AS DECIMAL(9, 4))
            END AS discount_pct
        ),
        o AS raw
    FROM orders_source o
)
SELECT
    * REPLACE (coalesce(discount_pct, 0)::DECIMAL(9, 4) AS discount_pct),
    order_amount * (100 - coalesce(discount_pct, 0))::DECIMAL(10, 4) * 0.01 AS net_revenue,
    discount_pct AS stated_discount
FROM typed
