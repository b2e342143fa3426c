-- uses: priced_orders
WITH monthly AS (
    SELECT
        source_system,
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) AS order_rows,
        count(*) FILTER (order_amount IS NULL OR order_amount < 0) AS invalid_amounts
    FROM priced_orders
    GROUP BY ALL
)
SELECT
    *,
    invalid_amounts / order_rows AS defect_rate,
    sum(invalid_amounts) OVER whole / sum(order_rows) OVER whole AS system_rate,
    order_rows >= 20 AND invalid_amounts * sum(order_rows) OVER whole > 3 * order_rows * sum(invalid_amounts) OVER whole
        AS spike
FROM monthly
WINDOW whole AS (PARTITION BY source_system)
