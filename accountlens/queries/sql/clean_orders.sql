-- uses: first_orders
SELECT * REPLACE (
    order_amount::DOUBLE AS order_amount, discount_pct::DOUBLE AS discount_pct, net_revenue::DOUBLE AS net_revenue
)
FROM first_orders
