-- uses: priced_orders, crm_ids
SELECT source_row, order_id, concat_ws(
    ',',
    CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
    CASE WHEN order_id IS NOT NULL AND source_row > min(source_row) OVER same_id THEN 'duplicate_order_id' END,
    CASE WHEN coalesce(customer_id, '') = '' THEN 'missing_customer_id' END,
    CASE WHEN customer_id <> '' AND customer_id NOT IN (FROM crm_ids) THEN 'unknown_customer' END,
    CASE WHEN order_date IS NULL THEN 'invalid_date' END,
    CASE WHEN order_amount IS NULL OR order_amount < 0 THEN 'invalid_amount' END,
    CASE WHEN quantity IS NULL OR quantity <= 0 OR quantity <> floor(quantity) THEN 'invalid_quantity' END,
    CASE WHEN raw.discount_pct IS NOT NULL AND (stated_discount BETWEEN 0 AND 100) IS NOT TRUE
        THEN 'invalid_discount' END
) AS reasons
FROM priced_orders
WINDOW same_id AS (PARTITION BY order_id)
QUALIFY reasons <> ''
