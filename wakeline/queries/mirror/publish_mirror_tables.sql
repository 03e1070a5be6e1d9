SELECT src_table, row_key, whole_row.*, _synced_at, _deleted FROM per_load_mirror
