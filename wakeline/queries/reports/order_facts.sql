WITH items AS (
    SELECT
        order_id,
        count(*) AS n,
        count(DISTINCT seller_id) AS sellers,
        sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS total
    FROM live_rows WHERE src_table = 'order_items' GROUP BY order_id
),
payments AS (
    SELECT order_id, count(*) AS n, sum(payment_value) AS total
    FROM live_rows WHERE src_table = 'order_payments' GROUP BY order_id
)
SELECT
    o.order_id,
    o.order_status,
    o.order_purchase_timestamp,
    c.customer_unique_id,
    c.customer_state,
    coalesce(items.n, 0) AS item_count,
    coalesce(items.sellers, 0) AS seller_count,
    coalesce(items.total, 0) AS item_total,
    coalesce(payments.n, 0) AS payment_count,
    coalesce(payments.total, 0) AS paid_total
FROM live_rows AS o
LEFT JOIN live_rows AS c ON c.src_table = 'customers' AND c.row_key = o.customer_id
LEFT JOIN items ON items.order_id = o.order_id
LEFT JOIN payments ON payments.order_id = o.order_id
WHERE o.src_table = 'orders'
