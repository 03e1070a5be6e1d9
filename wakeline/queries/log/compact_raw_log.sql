SELECT event_id, src_table, row_key, op, payload, loaded_at FROM per_load_mirror
UNION ALL
SELECT event_id, src_table, row_key, op, payload, loaded_at
FROM last_events
SEMI JOIN per_load_mirror USING (src_table, row_key)
WHERE op = 'D'
