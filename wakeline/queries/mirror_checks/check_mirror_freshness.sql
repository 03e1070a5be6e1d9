SELECT
    src_table,
    max(loaded_at) AS last_loaded_at,
    max(commit_ts) FILTER (commit_ts <= loaded_at) AS last_commit_ts,
    (epoch_us(greatest(last_loaded_at, TIMESTAMP '2024-03-15')) - epoch_us(last_loaded_at)) / 1e6
        AS idle_seconds,
    (epoch_us(TIMESTAMP '2024-03-15') - epoch_us(last_commit_ts)) / 1e6 AS behind_seconds
FROM source_tables
LEFT JOIN typed_events USING (src_table)
GROUP BY src_table
