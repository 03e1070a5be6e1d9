SELECT
    seller_id,
    count(*) AS live_items,
    sum(coalesce(price, 0)) AS price_total,
    sum(coalesce(freight_value, 0)) AS freight_total
FROM live_rows
WHERE src_table = 'order_items'
GROUP BY seller_id
