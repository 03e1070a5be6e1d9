WITH accepted AS (
    SELECT src_table, row_key FROM clean_rows
    WHERE src_table <> 'orders'
        OR customer_id IN (SELECT row_key FROM clean_rows WHERE src_table = 'customers')
),
pointers AS (
    SELECT src_table, row_key, column_name, parent, to_json(whole_row) ->> column_name AS target
    FROM clean_rows JOIN foreign_keys USING (src_table)
)
SELECT src_table, row_key, list(column_name ORDER BY column_name) AS failed_columns
FROM pointers
WHERE (target IS NOT NULL OR src_table = 'orders')
    AND NOT EXISTS (FROM accepted AS a WHERE a.src_table = parent AND a.row_key = target)
GROUP BY src_table, row_key
