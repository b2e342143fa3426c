-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_category) AS buyers FROM basket_items)
SELECT
    a.product_category AS category_a,
    b.product_category AS category_b,
    count(*) AS shared_customers,
    count(*) / min(a.buyers) AS confidence,
    confidence / (min(b.buyers) / (SELECT count(DISTINCT customer_id) FROM basket_items)) AS lift
FROM items a
JOIN items b ON a.customer_id = b.customer_id AND a.product_category <> b.product_category
GROUP BY category_a, category_b
HAVING count(*) >= 5
