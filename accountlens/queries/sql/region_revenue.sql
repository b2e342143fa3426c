-- uses: profile_rows
SELECT region, sum(total_net_revenue)::DOUBLE AS total_net_revenue, count(customer_id) AS customers
FROM profile_rows
WHERE region IS NOT NULL
GROUP BY region
