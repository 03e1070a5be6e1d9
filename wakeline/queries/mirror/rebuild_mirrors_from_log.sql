SELECT src_table, row_key, whole_row.*, false AS _deleted, TIMESTAMP '2024-03-15' AS _synced_at
FROM typed_events
WHERE usable
QUALIFY op <> 'D' AND row_number() OVER (
    PARTITION BY src_table, row_key
    ORDER BY commit_ts DESC NULLS FIRST, loaded_at DESC, event_id DESC
) = 1
