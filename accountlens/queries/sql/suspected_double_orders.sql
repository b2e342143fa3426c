-- uses: first_orders
SELECT
    source_row,
    order_id,
    customer_id,
    o.order_amount::DOUBLE AS order_amount,
    lag(source_row) OVER series AS earlier_source_row,
    (epoch_us(order_date) - epoch_us(lag(order_date) OVER series)) // 1000000 AS seconds_apart
FROM first_orders o
WHERE customer_id IS NOT NULL AND product_category IS NOT NULL AND order_date IS NOT NULL AND o.order_amount > 0
WINDOW series AS (PARTITION BY customer_id, product_category, o.order_amount ORDER BY order_date, source_row)
QUALIFY order_date <= lag(order_date) OVER series + INTERVAL 24 HOURS
