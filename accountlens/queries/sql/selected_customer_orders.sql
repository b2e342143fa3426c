-- uses: profile_rows
SELECT * FROM orders_source WHERE customer_id IN (SELECT customer_id FROM profile_rows WHERE value_tier = 'High')
