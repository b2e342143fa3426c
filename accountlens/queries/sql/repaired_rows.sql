-- The profile over the repaired exports, with exact money.
-- uses: priced_orders, clean_customers, normalize_categories
WITH dates AS (
    SELECT
        written,
        CASE
            WHEN regexp_full_match(written, '\s*\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?\s*')
            THEN TRY_CAST(trim(written, E' \t\r\n') AS TIMESTAMP)
            WHEN regexp_full_match(written, '\s*(\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4})\s*')
            THEN try_strptime(trim(written, E' \t\r\n'), ['%Y/%m/%d', '%d/%m/%Y'])
        END AS moment
    FROM (
        SELECT order_date AS written FROM orders_source
        UNION SELECT signup_date FROM customers_source
        UNION SELECT unnest([created_date, resolved_date]) FROM support_tickets_source
    )
),
ids AS (
    SELECT written, nullif(upper(regexp_replace(written, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')), '') AS id
    FROM (
        SELECT unnest([order_id, customer_id]) AS written FROM orders_source
        UNION SELECT customer_id FROM customers_source
        UNION SELECT unnest([ticket_id, customer_id]) FROM support_tickets_source
    )
),
kept_orders AS (
    SELECT
        own.id AS order_id,
        buyer.id AS customer_id,
        dates.moment AS order_date,
        CASE WHEN o.discount_pct BETWEEN 0 AND 100 THEN o.net_revenue ELSE o.order_amount END AS net_revenue
    FROM priced_orders o
    LEFT JOIN ids own ON own.written = o.order_id
    LEFT JOIN ids buyer ON buyer.written = o.raw.customer_id
    LEFT JOIN dates ON dates.written = o.raw.order_date
    QUALIFY own.id IS NULL OR o.source_row = min(o.source_row) OVER (PARTITION BY own.id)
),
kept_tickets AS (
    SELECT
        own.id AS ticket_id,
        asker.id AS customer_id,
        CASE WHEN TRY_CAST(t.satisfaction_score AS DOUBLE) BETWEEN 1 AND 5 THEN t.satisfaction_score::DOUBLE END
            AS score,
        CASE WHEN resolved.moment < created.moment THEN NULL ELSE resolved.moment END AS resolved_at,
        floor((epoch_us(resolved_at) - epoch_us(created.moment)) / 86400e6) AS resolution_days
    FROM support_tickets_source t
    LEFT JOIN ids own ON own.written = t.ticket_id
    LEFT JOIN ids asker ON asker.written = t.customer_id
    LEFT JOIN dates created ON created.written = t.created_date
    LEFT JOIN dates resolved ON resolved.written = t.resolved_date
    QUALIFY row_number() OVER (
        PARTITION BY own.id, CASE WHEN own.id IS NULL THEN (
            asker.id, created.moment, resolved_at, score,
            severity, status, ticket_type, product_area, assigned_team, reopened_flag, sla_hours
        ) END
        ORDER BY score NULLS LAST, asker.id NULLS FIRST, created.moment NULLS FIRST, resolved_at NULLS FIRST
    ) = 1
),
kept_customers AS (
    SELECT c.* REPLACE (
        ids.id AS customer_id,
        regexp_replace(c.customer_name, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS customer_name,
        dates.moment AS signup_date,
        regions.canonical_value AS region,
        segments.canonical_value AS segment
    )
    FROM clean_customers c
    JOIN customers_source exported ON exported.source_row = c.source_row
    LEFT JOIN ids ON ids.written = c.customer_id
    LEFT JOIN dates ON dates.written = exported.signup_date
    LEFT JOIN normalize_categories regions ON regions.column_name = 'region' AND regions.raw_value = c.region
    LEFT JOIN normalize_categories segments ON segments.column_name = 'segment' AND segments.raw_value = c.segment
    QUALIFY ids.id IS NULL OR c.source_row = max(c.source_row) OVER (PARTITION BY ids.id)
),
bought AS (
    SELECT
        customer_id,
        count(order_id) AS n,
        sum(net_revenue) AS revenue,
        avg(net_revenue) AS mean,
        max(order_date) AS latest
    FROM kept_orders
    GROUP BY customer_id
),
asked AS (
    SELECT customer_id, count(ticket_id) AS n, avg(resolution_days) AS mean_days, avg(score) AS mean_score
    FROM kept_tickets
    GROUP BY customer_id
)
SELECT
    c.*,
    coalesce(bought.n, 0) AS order_count,
    coalesce(revenue, 0) AS total_net_revenue,
    coalesce(bought.mean, 0) AS average_order_value,
    latest AS last_order_date,
    coalesce(asked.n, 0) AS ticket_count,
    mean_days AS avg_resolution_days,
    mean_score AS avg_satisfaction_score,
    CASE WHEN revenue >= 10000 THEN 'High' WHEN revenue >= 1000 THEN 'Medium' ELSE 'Low' END AS value_tier,
    (
        mean_score < 3
        OR mean_days > 7
        OR regexp_full_match(lower(c.active_flag), '[\s\v\x85\p{Z}]*(false|0|n|no)[\s\v\x85\p{Z}]*')
    ) IS TRUE AS risk_flag
FROM kept_customers c
LEFT JOIN bought ON bought.customer_id = c.customer_id
LEFT JOIN asked ON asked.customer_id = c.customer_id
