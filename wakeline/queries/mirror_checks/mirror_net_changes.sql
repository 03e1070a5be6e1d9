SELECT
    src_table,
    row_key,
    CASE WHEN was IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    if(
        change_type = 'update',
        list_sort([c FOR c IN json_keys(was) IF (was ->> c) IS DISTINCT FROM (now ->> c)]),
        []
    ) AS changed_columns
FROM (SELECT src_table, row_key, to_json(whole_row) AS was FROM live_rows_at_export)
FULL JOIN (SELECT src_table, row_key, to_json(whole_row) AS now FROM live_rows)
    USING (src_table, row_key)
WHERE was IS DISTINCT FROM now
