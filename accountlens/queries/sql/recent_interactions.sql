-- uses: first_orders, clean_tickets, crm_ids
WITH interactions AS (
    SELECT customer_id, 'order' AS kind, order_id AS reference_id, order_date AS happened_at FROM first_orders
    UNION
    SELECT customer_id, 'ticket', ticket_id, created_date FROM clean_tickets
)
SELECT
    customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY happened_at DESC, kind, reference_id))::INT AS position,
    kind,
    reference_id,
    happened_at
FROM interactions
JOIN crm_ids USING (customer_id)
WHERE reference_id IS NOT NULL AND happened_at IS NOT NULL
QUALIFY position <= 10
