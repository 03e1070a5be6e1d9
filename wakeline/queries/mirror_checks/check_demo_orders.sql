SELECT order_id, order_status, _deleted, _synced_at
FROM per_load_mirror
WHERE src_table = 'orders' AND starts_with(order_id, 'demo')
