WITH effects AS (
    SELECT
        event_id,
        coalesce(bool_or(op <> 'D') OVER earlier, false) AS stored,
        CASE
            WHEN op = 'D' THEN if(stored, 'deleted', 'ignored')
            WHEN NOT stored THEN 'inserted'
            WHEN last_value(op) OVER earlier = 'D' THEN 'revived'
            ELSE 'updated'
        END AS effect
    FROM load_winners
    WINDOW earlier AS (
        PARTITION BY src_table, row_key ORDER BY loaded_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    loaded_at,
    src_table,
    count(*) AS events,
    count(*) FILTER (NOT usable) AS skipped,
    count(*) FILTER (usable AND effect IS NULL) AS superseded,
    count(*) FILTER (effect = 'inserted') AS inserted,
    count(*) FILTER (effect = 'updated') AS updated,
    count(*) FILTER (effect = 'revived') AS revived,
    count(*) FILTER (effect = 'deleted') AS deleted,
    count(*) FILTER (effect = 'ignored') AS ignored
FROM typed_events
LEFT JOIN effects USING (event_id)
GROUP BY loaded_at, src_table
