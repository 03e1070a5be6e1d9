WITH pairs AS (
    SELECT seller_id, order_id, min(shipping_limit_date) AS due
    FROM live_rows WHERE src_table = 'order_items' AND seller_id IS NOT NULL GROUP BY ALL
)
SELECT
    pairs.seller_id,
    s.seller_state,
    count(*) AS delivered_orders,
    count(*) FILTER (o.order_delivered_carrier_date > due) AS late_handovers,
    count(*) FILTER (
        CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)
    ) AS late_deliveries,
    late_deliveries / delivered_orders AS late_share
FROM pairs
JOIN live_rows AS o ON o.src_table = 'orders' AND o.row_key = pairs.order_id
LEFT JOIN live_rows AS s ON s.src_table = 'sellers' AND s.row_key = pairs.seller_id
WHERE o.order_status = 'delivered'
GROUP BY pairs.seller_id, s.seller_state
