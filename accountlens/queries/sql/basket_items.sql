-- uses: first_orders
SELECT DISTINCT customer_id, product_category
FROM first_orders
WHERE customer_id IS NOT NULL AND product_category IS NOT NULL
