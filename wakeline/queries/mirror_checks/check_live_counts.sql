SELECT
    src_table,
    count(*) FILTER (NOT _deleted) AS live_rows,
    count(*) FILTER (_deleted) AS deleted_rows
FROM source_tables
LEFT JOIN per_load_mirror USING (src_table)
GROUP BY src_table
