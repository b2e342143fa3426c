SELECT DISTINCT customer_id FROM customers_source WHERE customer_id IS NOT NULL
