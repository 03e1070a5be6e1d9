WITH rebuilt AS (
    SELECT * FROM typed_events
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY src_table, row_key
        ORDER BY commit_ts DESC NULLS FIRST, loaded_at DESC, event_id DESC
    ) = 1
)
SELECT
    src_table,
    row_key,
    CASE
        WHEN running.op = 'D' AND rebuilt.op = 'D' THEN NULL
        WHEN rebuilt.op = 'D' THEN 'only_running'
        WHEN running.op = 'D' THEN 'only_rebuild'
        WHEN running.whole_row IS DISTINCT FROM rebuilt.whole_row THEN 'values_differ'
    END AS finding,
    running.event_id AS running_event_id,
    rebuilt.event_id AS rebuild_event_id
FROM last_events AS running
JOIN rebuilt USING (src_table, row_key)
WHERE finding IS NOT NULL
