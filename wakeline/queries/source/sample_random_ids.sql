SELECT
    src_table,
    row_key,
    CAST(row_number() OVER (PARTITION BY src_table ORDER BY md5('42:' || row_key), row_key) AS INT)
        AS draw_no
FROM (SELECT DISTINCT src_table, row_key FROM csv_lines)
WHERE src_table IN ('customers', 'products') AND row_key IS NOT NULL
QUALIFY draw_no <= 50
