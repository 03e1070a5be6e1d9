SELECT * REPLACE (
    if(was_updated, 'delivered', order_status) AS order_status,
    if(was_updated, TIMESTAMP '2024-03-08 12:00:00', order_delivered_carrier_date)
        AS order_delivered_carrier_date,
    if(was_updated, TIMESTAMP '2024-03-08 12:00:00', order_delivered_customer_date)
        AS order_delivered_customer_date
)
FROM (
    SELECT
        order_row.*,
        coalesce(
            translate(row_key, 'DEMO', 'demo') LIKE 'demo%'
                AND translate(order_status, 'DELIVR', 'delivr') <> 'delivered',
            false
        ) AS was_updated
    FROM clean_rows
    WHERE src_table = 'orders'
)
