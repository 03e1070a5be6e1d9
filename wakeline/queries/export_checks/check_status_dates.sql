WITH checked AS (
    SELECT *, coalesce(order_status, '') AS status FROM clean_rows WHERE src_table = 'orders'
)
SELECT order_id, 'canceled_but_approved' AS rule_name, order_status FROM checked
WHERE status = 'canceled' AND order_approved_at IS NOT NULL
UNION ALL
SELECT order_id, 'carrier_date_unexpected', order_status FROM checked
WHERE status NOT IN ('shipped', 'delivered') AND order_delivered_carrier_date IS NOT NULL
UNION ALL
SELECT order_id, 'delivery_date_unexpected', order_status FROM checked
WHERE status <> 'delivered' AND order_delivered_customer_date IS NOT NULL
