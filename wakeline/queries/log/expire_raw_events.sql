SELECT
    src_table,
    count(*) FILTER (expired) AS expired_events,
    count(*) FILTER (NOT expired) AS kept_events,
    count(DISTINCT src_file) FILTER (expired) AS expired_files,
    min(loaded_at) FILTER (NOT expired) AS oldest_kept
FROM (SELECT *, loaded_at + INTERVAL 7 DAY < TIMESTAMP '2024-03-15' AS expired FROM cdc_events)
GROUP BY src_table
