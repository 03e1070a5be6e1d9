WITH landed AS (
    SELECT *, TRY_CAST(payload AS JSON) AS doc FROM loadable_records WHERE NOT loaded_before
),
winners AS (
    SELECT * FROM (
        SELECT *, {phase: 1, time: TIMESTAMP '2024-03-14 23:50:00'} AS run FROM typed_events
        UNION ALL BY NAME
        SELECT *, {phase: 2, time: loaded_at} AS run FROM TYPED(landed)
    )
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY src_table, row_key, run
        ORDER BY commit_ts DESC NULLS FIRST, loaded_at DESC, event_id DESC, src_file DESC,
            row_no DESC
    ) = 1
)
SELECT
    src_table,
    row_key,
    unnest(last(whole_row ORDER BY run) FILTER (op <> 'D')),
    last(op = 'D' ORDER BY run) AS _deleted,
    max(run).time AS _synced_at
FROM winners
GROUP BY src_table, row_key
HAVING bool_or(op <> 'D')
