SELECT order_row.*, _deleted, _synced_at FROM per_load_mirror WHERE src_table = 'orders'
