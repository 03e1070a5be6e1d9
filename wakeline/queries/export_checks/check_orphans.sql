SELECT src_table, column_name, missing_value, count(*) AS child_rows
FROM (
    SELECT src_table, column_name, parent, cells ->> column_name AS missing_value
    FROM csv_lines JOIN foreign_keys USING (src_table)
)
WHERE missing_value IS NOT NULL
    AND NOT EXISTS (FROM csv_lines AS p WHERE p.src_table = parent AND p.row_key = missing_value)
GROUP BY ALL
