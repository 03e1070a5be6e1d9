SELECT
    order_id,
    1 AS payment_sequential,
    'credit_card' AS payment_type,
    1 AS payment_installments,
    CAST(total AS DECIMAL(10, 2)) AS payment_value
FROM (
    SELECT order_id, sum(coalesce(price, 0)) + sum(coalesce(freight_value, 0)) AS total
    FROM clean_rows WHERE src_table = 'order_items' GROUP BY order_id
)
WHERE abs(total) < 100000000
    AND order_id IN (SELECT order_id FROM clean_rows WHERE src_table = 'orders')
    AND order_id NOT IN (SELECT order_id FROM clean_rows WHERE src_table = 'order_payments')
