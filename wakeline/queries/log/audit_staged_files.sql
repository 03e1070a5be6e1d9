SELECT
    *,
    CASE
        WHEN NOT (contains(file_path, 'public/') AND ends_with(file_path, '.parquet'))
            THEN 'ignored'
        WHEN file_path IN (SELECT src_file FROM cdc_events) THEN 'already_loaded'
        WHEN src_table IN (SELECT src_table FROM source_tables) THEN 'merged'
        ELSE 'unrouted'
    END AS outcome
FROM (
    SELECT
        file_path,
        count(*) AS row_count,
        min(arrived_at) AS arrived_at,
        nullif(regexp_extract(file_path, 'public/([^/]+)/', 1), '') AS src_table
    FROM staged_changes
    GROUP BY file_path
)
