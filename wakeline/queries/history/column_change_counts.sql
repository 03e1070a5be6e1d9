WITH pairs AS (
    SELECT src_table, row_key, to_json(whole_row) AS later, lag(later) OVER in_order AS earlier
    FROM dated_events
    WINDOW in_order AS (PARTITION BY src_table, row_key ORDER BY commit_ts, loaded_at, event_id)
    QUALIFY op <> 'D' AND lag(op) OVER in_order <> 'D'
)
SELECT
    src_table,
    column_name,
    count(row_key) AS compared,
    count(*) FILTER (was IS NULL AND now IS NOT NULL) AS filled,
    count(*) FILTER (was IS NOT NULL AND now IS NULL) AS cleared,
    count(*) FILTER (was <> now) AS replaced,
    count(DISTINCT row_key) FILTER (was IS DISTINCT FROM now) AS keys_changed
FROM (
    SELECT *, earlier ->> column_name AS was, later ->> column_name AS now
    FROM source_columns LEFT JOIN pairs USING (src_table)
    WHERE NOT is_key
)
GROUP BY src_table, column_name
