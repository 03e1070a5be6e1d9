SELECT src_table, row_key FROM clean_rows
WHERE order_id = (
    SELECT order_id FROM clean_rows
    WHERE src_table = 'orders' AND translate(order_id, 'DEMO', 'demo') LIKE 'demo%'
    ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id
    LIMIT 1
)
