-- Each clean order's place by age, counted from the end of the oldest 70 percent.
SELECT
    order_id,
    row_number() OVER (ORDER BY order_purchase_timestamp NULLS LAST, order_id)
        - count(*) OVER () * 70 // 100 AS place
FROM clean_rows
WHERE src_table = 'orders'
