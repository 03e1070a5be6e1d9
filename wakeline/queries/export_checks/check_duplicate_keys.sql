SELECT src_table, row_key, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM csv_lines
WHERE row_key IS NOT NULL
GROUP BY src_table, row_key
HAVING count(*) > 1
