-- uses: quality_report, kpi_summary, region_revenue, category_revenue, profile_rows
SELECT 'quality_report' AS result, dataset AS item, "check" AS measure, "count"::DOUBLE AS value FROM quality_report
UNION ALL
SELECT 'kpi_summary', 'all', metric, value FROM kpi_summary
UNION ALL
SELECT 'region_revenue', region, unnest(['total_net_revenue', 'customers']), unnest([total_net_revenue, customers])
FROM region_revenue
UNION ALL
SELECT 'category_revenue', product_category, unnest(['total_net_revenue', 'orders']), unnest([total_net_revenue, orders])
FROM category_revenue
UNION ALL
SELECT
    'customer_profile',
    value_tier,
    unnest(['rows', 'risk_rows', 'total_net_revenue']),
    unnest([count(*), count(*) FILTER (risk_flag), sum(total_net_revenue)::DOUBLE])
FROM profile_rows
GROUP BY value_tier
