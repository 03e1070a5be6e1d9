WITH kept_keys AS (
    SELECT DISTINCT src_table, row_key, true AS kept
    FROM typed_events
    WHERE usable AND loaded_at >= TIMESTAMP '2024-03-08'
)
SELECT
    src_table,
    count(event_id) AS live_rows,
    count(event_id) - count(kept) AS unrecoverable_rows,
    min(loaded_at) AS oldest_needed
FROM source_tables
LEFT JOIN live_rows USING (src_table)
LEFT JOIN kept_keys USING (src_table, row_key)
GROUP BY src_table
