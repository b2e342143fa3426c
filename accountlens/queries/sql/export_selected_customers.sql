-- uses: customer_profile
SELECT * FROM customer_profile
WHERE region IN ('Lakelands', 'Amber Coast') AND value_tier IN ('High', 'Medium') AND risk_flag
