WITH newest AS (
    SELECT * FROM typed_events
    WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY src_table, row_key
        ORDER BY loaded_at DESC, commit_ts DESC NULLS FIRST, event_id DESC
    ) = 1
)
SELECT
    src_table,
    row_key,
    newest.event_id AS skipped_event_id,
    newest.op,
    newest.loaded_at,
    newest.bad_numbers AS columns_at_fault,
    merged.event_id AS merged_event_id
FROM newest
LEFT JOIN last_events AS merged USING (src_table, row_key)
WHERE NOT newest.usable
