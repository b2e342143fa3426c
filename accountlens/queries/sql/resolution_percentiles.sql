-- uses: clean_tickets
WITH durations AS (
    SELECT product_area, severity, (epoch_us(resolved_date) - epoch_us(created_date)) / 3600e6 AS taken
    FROM clean_tickets
    WHERE product_area IS NOT NULL AND severity IS NOT NULL AND resolved_date >= created_date
)
SELECT
    product_area,
    severity,
    count(*) AS tickets,
    quantile_cont(taken, 0.5) AS p50_hours,
    quantile_cont(taken, 0.9) AS p90_hours,
    quantile_cont(taken, 0.99) AS p99_hours
FROM durations
GROUP BY ALL
