SELECT order_status, count(*) AS order_count FROM live_rows WHERE src_table = 'orders' GROUP BY ALL
