-- uses: priced_orders
WITH marked AS (
    SELECT raw.*, net_revenue, source_row > min(source_row) OVER (PARTITION BY order_id) AS dropped
    FROM priced_orders
    WHERE order_id IS NOT NULL
)
SELECT
    order_id,
    count(*) AS copies,
    count(DISTINCT [*COLUMNS(* EXCLUDE (source_row, net_revenue, dropped))]) AS versions,
    min(source_row) AS kept_source_row,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END,
        CASE WHEN count(DISTINCT [order_amount]) > 1 THEN 'order_amount' END,
        CASE WHEN count(DISTINCT [currency]) > 1 THEN 'currency' END,
        CASE WHEN count(DISTINCT [product_category]) > 1 THEN 'product_category' END,
        CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
        CASE WHEN count(DISTINCT [discount_pct]) > 1 THEN 'discount_pct' END,
        CASE WHEN count(DISTINCT [sales_channel]) > 1 THEN 'sales_channel' END,
        CASE WHEN count(DISTINCT [payment_status]) > 1 THEN 'payment_status' END,
        CASE WHEN count(DISTINCT [delivery_status]) > 1 THEN 'delivery_status' END,
        CASE WHEN count(DISTINCT [sales_rep]) > 1 THEN 'sales_rep' END,
        CASE WHEN count(DISTINCT [source_system]) > 1 THEN 'source_system' END
    ) AS differing_columns,
    coalesce(sum(net_revenue) FILTER (dropped), 0)::DOUBLE AS dropped_net_revenue
FROM marked
GROUP BY order_id
HAVING count(*) > 1
