-- The event that counts for each key in each load.
SELECT * FROM typed_events
WHERE usable
QUALIFY row_number() OVER (
    PARTITION BY src_table, row_key, loaded_at ORDER BY commit_ts DESC NULLS FIRST, event_id DESC
) = 1
