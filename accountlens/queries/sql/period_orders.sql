-- The first orders dated in 2024 or 2025.
-- uses: first_orders
SELECT * FROM first_orders WHERE year(order_date) IN (2024, 2025)
