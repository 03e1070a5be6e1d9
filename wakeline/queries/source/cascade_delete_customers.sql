WITH gone AS (SELECT customer_id FROM last_events WHERE src_table = 'customers' AND op = 'D')
SELECT src_table, row_key, customer_id AS gone_customer_id
FROM clean_rows JOIN gone USING (customer_id)
UNION ALL
SELECT child.src_table, child.row_key, gone.customer_id
FROM clean_rows AS child
JOIN clean_rows AS parent ON parent.src_table = 'orders' AND parent.order_id = child.order_id
JOIN gone ON gone.customer_id = parent.customer_id
WHERE child.src_table <> 'orders'
