SELECT
    coalesce(t.product_category_name_english, p.product_category_name) AS category,
    CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
    count(*) AS item_count,
    count(DISTINCT o.order_id) AS order_count,
    sum(coalesce(i.price, 0)) AS revenue
FROM live_rows AS i
JOIN live_rows AS o ON o.src_table = 'orders' AND o.row_key = i.order_id
LEFT JOIN live_rows AS p ON p.src_table = 'products' AND p.row_key = i.product_id
LEFT JOIN live_rows AS t
    ON t.src_table = 'product_category_name_translation' AND t.row_key = p.product_category_name
WHERE i.src_table = 'order_items' AND o.order_status IS DISTINCT FROM 'canceled'
GROUP BY ALL
