WITH pointers AS (
    SELECT src_table, row_key, column_name, parent, to_json(whole_row) ->> column_name AS parent_key
    FROM live_rows JOIN foreign_keys USING (src_table)
)
SELECT p.* EXCLUDE (parent), if(e.op IS NULL, 'unknown', 'deleted') AS parent_state
FROM pointers AS p
LEFT JOIN last_events AS e ON e.src_table = p.parent AND e.row_key = p.parent_key
WHERE parent_key IS NOT NULL AND coalesce(e.op, 'D') = 'D'
