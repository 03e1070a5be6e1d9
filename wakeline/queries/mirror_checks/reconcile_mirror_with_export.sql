SELECT
    src_table,
    row_key,
    CASE
        WHEN held IS NULL THEN 'missing_in_mirror'
        WHEN exported IS NULL THEN 'extra_in_mirror'
        ELSE 'different'
    END AS finding,
    if(
        finding = 'different',
        list_sort([c FOR c IN json_keys(held) IF (held ->> c) IS DISTINCT FROM (exported ->> c)]),
        []
    ) AS differing_columns
FROM (SELECT src_table, row_key, to_json(whole_row) AS held FROM live_rows_at_export)
FULL JOIN (SELECT src_table, row_key, to_json(whole_row) AS exported FROM clean_rows)
    USING (src_table, row_key)
WHERE held IS DISTINCT FROM exported
