WITH kept AS (
    SELECT * FROM clean_rows
    WHERE order_id IN (
        SELECT order_id FROM clean_rows WHERE src_table = 'orders'
        ORDER BY md5('42:' || order_id), order_id LIMIT 500
    )
)
SELECT src_table, row_key FROM kept
UNION ALL
SELECT src_table, row_key FROM clean_rows
WHERE src_table = 'product_category_name_translation'
    OR src_table = 'customers' AND row_key IN (SELECT customer_id FROM kept)
    OR src_table = 'products' AND row_key IN (SELECT product_id FROM kept)
    OR src_table = 'sellers' AND row_key IN (SELECT seller_id FROM kept)
