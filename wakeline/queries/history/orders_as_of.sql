SELECT order_row.*, commit_ts
FROM dated_events
WHERE src_table = 'orders' AND commit_ts <= TIMESTAMP '2024-03-10 12:00:00'
QUALIFY op <> 'D' AND row_number() OVER (
    PARTITION BY row_key ORDER BY commit_ts DESC, loaded_at DESC, event_id DESC
) = 1
