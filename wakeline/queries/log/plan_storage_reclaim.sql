SELECT
    file_path,
    min(arrived_at) AS arrived_at,
    count(*) AS row_count,
    CASE
        WHEN min(arrived_at) >= TIMESTAMP '2024-03-15 01:00:00' THEN 'kept'
        WHEN file_path IN (SELECT src_file FROM cdc_events) THEN 'expired_loaded'
        WHEN contains(file_path, 'public/') AND ends_with(file_path, '.parquet')
            THEN 'expired_unloaded'
        ELSE 'expired_ignored'
    END AS outcome
FROM staged_changes
GROUP BY file_path
