-- uses: first_orders
SELECT
    sales_channel,
    sales_rep,
    count(*) AS orders,
    sum(order_amount)::DOUBLE AS gross_amount,
    sum(order_amount * discount_pct)::DOUBLE / 100 AS discount_amount,
    sum(order_amount * discount_pct)::DOUBLE / sum(order_amount)::DOUBLE AS effective_pct,
    (sum(sum(order_amount * discount_pct)) OVER channel)::DOUBLE / (sum(sum(order_amount)) OVER channel)::DOUBLE
        AS channel_pct
FROM first_orders
WHERE order_amount > 0 AND discount_pct BETWEEN 0 AND 100 AND sales_channel IS NOT NULL AND sales_rep IS NOT NULL
GROUP BY sales_channel, sales_rep
WINDOW channel AS (PARTITION BY sales_channel)
