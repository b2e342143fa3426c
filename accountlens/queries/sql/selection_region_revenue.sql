-- uses: selected_rows
SELECT selection_id, region, sum(total_net_revenue)::DOUBLE AS total_net_revenue
FROM selected_rows
WHERE region IS NOT NULL
GROUP BY ALL
