SELECT batch_no, src_table, entry_no, order_tables_row.*, len(bad_numbers) > 0 AS has_bad_number
FROM batch_entries
