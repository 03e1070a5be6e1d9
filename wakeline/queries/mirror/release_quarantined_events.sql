WITH own_events AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY src_table, row_key
            ORDER BY loaded_at DESC, commit_ts DESC NULLS FIRST, event_id DESC
        ) AS recency
    FROM typed_events
    SEMI JOIN source_tables USING (src_table)
)
SELECT
    e.event_id,
    e.src_table,
    e.row_key,
    CASE
        WHEN e.row_key IS NULL THEN 'held'
        WHEN e.recency > 1 THEN 'superseded'
        WHEN e.op = 'D' AND merged.op <> 'D' THEN 'deleted'
        WHEN e.op = 'D' THEN 'ignored'
        WHEN merged.op <> 'D' THEN 'updated'
        ELSE 'inserted'
    END AS outcome,
    unnest(CASE WHEN newest.op <> 'D' THEN newest.whole_row END)
FROM own_events AS e
LEFT JOIN last_events AS merged USING (src_table, row_key)
LEFT JOIN (FROM own_events WHERE recency = 1) AS newest USING (src_table, row_key)
WHERE NOT e.usable
