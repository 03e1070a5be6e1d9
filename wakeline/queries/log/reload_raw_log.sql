SELECT src_file, op, src_table, count(*) AS row_count, loaded_before
FROM loadable_records
GROUP BY ALL
