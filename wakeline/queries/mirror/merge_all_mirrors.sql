WITH winners AS (
    SELECT
        *,
        CASE
            WHEN loaded_at < TIMESTAMP '2024-03-02' THEN TIMESTAMP '2024-03-02'
            WHEN loaded_at < TIMESTAMP '2024-03-08' THEN TIMESTAMP '2024-03-08'
            ELSE TIMESTAMP '2024-03-15'
        END AS run_time
    FROM typed_events
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY src_table, row_key, run_time
        ORDER BY commit_ts DESC NULLS FIRST, loaded_at DESC, event_id DESC
    ) = 1
)
SELECT
    src_table,
    row_key,
    unnest(arg_max(whole_row, run_time) FILTER (op <> 'D')),
    arg_max(op = 'D', run_time) AS _deleted,
    max(run_time) AS _synced_at
FROM winners
GROUP BY src_table, row_key
HAVING bool_or(op <> 'D')
