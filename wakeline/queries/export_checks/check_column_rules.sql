SELECT
    src_table,
    column_name,
    is_key OR (src_table, column_name) = ('orders', 'customer_id') AS required,
    count(cells) AS row_count,
    count(cells) - count(cell) AS null_cells,
    count(cell) - count(typed) AS unreadable_cells,
    count(*) FILTER (kind = 'text' AND length(cell) > 255) AS too_long_cells,
    unreadable_cells + too_long_cells + if(required, null_cells, 0) AS violations
FROM (
    SELECT *, cells ->> column_name AS cell, to_json(whole_row) ->> column_name AS typed
    FROM source_columns LEFT JOIN csv_lines USING (src_table)
)
GROUP BY src_table, column_name, is_key
