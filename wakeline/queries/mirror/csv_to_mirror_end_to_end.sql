WITH batched AS (
    SELECT
        src_table,
        row_key,
        CASE WHEN place > 0 THEN (place + 49) // 50 ELSE 0 END AS batch_no,
        order_tables_row.*
    FROM clean_rows JOIN ranked_orders USING (order_id)
)
SELECT
    * EXCLUDE (unfinished) REPLACE (
        if(unfinished, 'processing', order_status) AS order_status,
        if(unfinished, NULL, order_delivered_carrier_date) AS order_delivered_carrier_date,
        if(unfinished, NULL, order_delivered_customer_date) AS order_delivered_customer_date
    ),
    false AS _deleted
FROM (
    SELECT *, src_table = 'orders' AND batch_no = greatest(1, max(batch_no) OVER ()) AS unfinished
    FROM batched
)
