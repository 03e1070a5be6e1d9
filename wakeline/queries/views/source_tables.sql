SELECT DISTINCT src_table FROM source_columns
