-- uses: clean_customers
SELECT * FROM clean_customers
WHERE customer_id IS NOT NULL
QUALIFY source_row = max(source_row) OVER (PARTITION BY customer_id)
