-- uses: priced_orders
WITH readings AS (
    SELECT
        source_row,
        raw.order_date AS raw_date,
        order_date AS iso,
        try_strptime(regexp_extract(raw_date, '^\s*(\d{4}/\d\d/\d\d)\s*$', 1), '%Y/%m/%d') AS year_first,
        try_strptime(regexp_extract(raw_date, '^\s*(\d\d/\d\d/\d{4})\s*$', 1), '%d/%m/%Y') AS day_first
    FROM priced_orders
)
SELECT
    source_row,
    raw_date,
    CASE
        WHEN iso IS NOT NULL THEN 'iso'
        WHEN year_first IS NOT NULL THEN 'yyyy/MM/dd'
        WHEN day_first IS NOT NULL THEN 'dd/MM/yyyy'
    END AS date_format,
    coalesce(iso, year_first, day_first) AS order_date
FROM readings
