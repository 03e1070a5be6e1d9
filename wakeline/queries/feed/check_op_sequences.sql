SELECT
    event_id,
    src_table,
    row_key,
    CASE
        WHEN op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
        WHEN op = 'I' AND lag(op, 1, 'D') OVER in_order <> 'D' THEN 'insert_of_present'
        WHEN op = 'U' AND lag(op, 1, 'D') OVER in_order = 'D' THEN 'update_of_absent'
        WHEN op = 'D' AND lag(op, 1, 'D') OVER in_order = 'D' THEN 'delete_of_absent'
    END AS finding,
    lag(event_id) OVER in_order AS previous_event_id
FROM dated_events
WINDOW in_order AS (PARTITION BY src_table, row_key ORDER BY commit_ts, loaded_at, event_id)
QUALIFY finding IS NOT NULL
