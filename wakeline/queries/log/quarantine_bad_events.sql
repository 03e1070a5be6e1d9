SELECT
    event_id,
    src_table,
    src_file,
    CASE
        WHEN key_columns IS NULL THEN 'unknown_table'
        WHEN len(bad_numbers) > 0 THEN 'bad_number'
        ELSE 'null_key'
    END AS reason,
    CASE
        WHEN reason = 'null_key'
            THEN list_sort([k FOR k IN key_columns IF (to_json(whole_row) ->> k) IS NULL])
        ELSE bad_numbers
    END AS columns_at_fault
FROM typed_events
LEFT JOIN (
    SELECT src_table, list(column_name) AS key_columns FROM source_columns WHERE is_key GROUP BY 1
) USING (src_table)
WHERE NOT usable
