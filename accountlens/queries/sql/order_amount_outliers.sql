-- uses: first_orders
WITH centred AS (
    SELECT *, median(order_amount::DECIMAL(24, 6)) OVER (PARTITION BY product_category) AS centre
    FROM first_orders
    WHERE product_category IS NOT NULL AND order_amount > 0
),
spread AS (
    SELECT *, median(abs(order_amount - centre)) OVER (PARTITION BY product_category) AS usual FROM centred
)
SELECT source_row, order_id, product_category, s.order_amount::DOUBLE AS order_amount,
    centre::DOUBLE AS median_amount, usual::DOUBLE AS median_deviation
FROM spread s
WHERE usual > 0 AND abs(s.order_amount - centre) > 20 * usual
