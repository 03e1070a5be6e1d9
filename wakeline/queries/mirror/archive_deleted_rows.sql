SELECT src_table, row_key, _synced_at AS deleted_at
FROM per_load_mirror
WHERE _deleted AND _synced_at < TIMESTAMP '2024-03-08'
