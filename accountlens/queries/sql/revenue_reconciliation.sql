-- uses: priced_orders, first_orders, crm_ids
WITH stages AS (
    SELECT 'raw' AS stage, count(*) AS order_rows, sum(net_revenue) AS revenue FROM priced_orders
    UNION ALL
    SELECT 'deduplicated', count(*), sum(net_revenue) FROM first_orders
    UNION ALL
    SELECT 'with_category', count(*), sum(net_revenue) FROM first_orders WHERE product_category IS NOT NULL
    UNION ALL
    SELECT 'matched', count(*), sum(net_revenue) FROM first_orders JOIN crm_ids USING (customer_id)
    UNION ALL
    SELECT 'profile', count(*), sum(net_revenue) FROM first_orders JOIN customers_source USING (customer_id)
    UNION ALL
    SELECT 'with_region', count(*), sum(net_revenue) FROM first_orders JOIN customers_source USING (customer_id)
    WHERE region IS NOT NULL
)
SELECT stage, order_rows, coalesce(revenue, 0)::DOUBLE AS net_revenue FROM stages
