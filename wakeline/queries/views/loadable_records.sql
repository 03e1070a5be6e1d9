-- The landed records that a load picks up, as the events that they become.
SELECT
    file_path AS src_file,
    row_no,
    nullif(regexp_extract(file_path, 'public/([^/]+)/', 1), '') AS src_table,
    coalesce(TRY_CAST(payload AS JSON) ->> 'Op', 'I') AS op,
    payload,
    time_bucket(INTERVAL 10 MINUTE, arrived_at) + INTERVAL 10 MINUTE AS loaded_at,
    file_path IN (SELECT e.src_file FROM cdc_events AS e) AS loaded_before
FROM staged_changes
WHERE contains(file_path, 'public/') AND ends_with(file_path, '.parquet')
