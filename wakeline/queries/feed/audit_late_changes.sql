SELECT
    event_id,
    src_table,
    row_key,
    commit_ts,
    max(commit_ts) OVER (
        PARTITION BY src_table, row_key ORDER BY loaded_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS newer_commit_ts,
    row_number() OVER (
        PARTITION BY src_table, row_key ORDER BY loaded_at DESC, commit_ts DESC, event_id DESC
    ) = 1 AS still_last
FROM dated_events
QUALIFY newer_commit_ts > commit_ts
