SELECT * FROM (VALUES
    ('orders', 'customer_id', 'customers'),
    ('order_items', 'order_id', 'orders'),
    ('order_items', 'product_id', 'products'),
    ('order_items', 'seller_id', 'sellers'),
    ('order_payments', 'order_id', 'orders')
) AS declared(src_table, column_name, parent)
