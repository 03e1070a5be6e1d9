-- Every declared column.
SELECT src_table, unnest(string_split(names, ' ')) AS column_name, kind, is_key
FROM (VALUES
    ('customers', 'customer_id', 'text', true),
    ('customers', 'customer_unique_id customer_zip_code_prefix', 'text', false),
    ('customers', 'customer_city customer_state', 'text', false),
    ('sellers', 'seller_id', 'text', true),
    ('sellers', 'seller_zip_code_prefix seller_city seller_state', 'text', false),
    ('products', 'product_id', 'text', true),
    ('products', 'product_category_name', 'text', false),
    ('products', 'product_name_lenght product_description_lenght product_photos_qty', 'int', false),
    ('products', 'product_weight_g product_length_cm product_height_cm', 'int', false),
    ('products', 'product_width_cm', 'int', false),
    ('product_category_name_translation', 'product_category_name', 'text', true),
    ('product_category_name_translation', 'product_category_name_english', 'text', false),
    ('orders', 'order_id', 'text', true),
    ('orders', 'customer_id order_status', 'text', false),
    ('orders', 'order_purchase_timestamp order_approved_at', 'time', false),
    ('orders', 'order_delivered_carrier_date order_delivered_customer_date', 'time', false),
    ('orders', 'order_estimated_delivery_date', 'time', false),
    ('order_items', 'order_id', 'text', true),
    ('order_items', 'order_item_id', 'int', true),
    ('order_items', 'product_id seller_id', 'text', false),
    ('order_items', 'shipping_limit_date', 'time', false),
    ('order_items', 'price freight_value', 'money', false),
    ('order_payments', 'order_id', 'text', true),
    ('order_payments', 'payment_sequential', 'int', true),
    ('order_payments', 'payment_type', 'text', false),
    ('order_payments', 'payment_installments', 'int', false),
    ('order_payments', 'payment_value', 'money', false)
) AS declared(src_table, names, kind, is_key)
