-- How often each value, null included, occurs in each raw column.
SELECT dataset, column_name, raw_value, count(*) AS row_count
FROM (
    SELECT 'orders' AS dataset, column_name, raw_value
    FROM orders_source UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
    UNION ALL
    SELECT 'customers', column_name, raw_value
    FROM customers_source UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
    UNION ALL
    SELECT 'tickets', column_name, raw_value
    FROM support_tickets_source UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
)
GROUP BY ALL
